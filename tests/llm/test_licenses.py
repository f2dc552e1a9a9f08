"""Tests for license detection. The notices and copyright holders are synthetic test data."""

import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from ledgermatch.llm import queries
from ledgermatch.llm.license_texts import LICENSE_NAMES, compose_notice, embed_in_prose
from ledgermatch.llm.licenses import CLASSES, UNKNOWN, fit_license_model, scan_licenses
from tests.llm.support import create_docs_df, make_edge_case_documents, prose, read_rows
from tests.support import collect_tuples

LICENSE_NOTICE_CASES = {
    "Our manual comes to you under the MIT licence, as is.": ["MIT"],
    "# Licensed under the Apache License, Version 2.0 (the “License”);": ["Apache"],
    "You may share this under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "Shared under the GNU Affero General Public License v3": ["AGPL"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
    "Photo licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    "Photo licensed under CC BY 4.0": ["CC-BY"],
    "© 2031 Example Press. ALL RIGHTS RESERVED.": ["proprietary"],
    "Released under the BSD License.\nText licensed under CC BY-NC 4.0.": [
        "BSD",
        "CC-BY-NC",
    ],
    "Dual licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later OR MIT OR MPL-2.0": [
        "GPL",
        "MIT",
        "MPL",
    ],
    "Released under the MIT License. The images are licensed under CC BY 4.0.": [
        "CC-BY",
        "MIT",
    ],
    "This work is not licensed under the MIT License.": [],
    "It isn't available under the terms of the GNU General Public License.": [],
    "No longer released under the MIT License, but under the Apache License.": [
        "Apache"
    ],
    "A fishing license is available under the bridge.": [],
    "The general public has rights, and all tables are reserved.": [],
    "Researchers at MIT released a study.": [],
}

# Phrases that declare a license in the test tables, mapped to their license family.
DECLARED_LICENSE_CASES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC 4.0": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 40) + "\nAll rights reserved.") for doc_id in range(200)
    ]
    return fit_license_model(
        create_docs_df(spark, [*rows, *make_edge_case_documents()])
    )


def test_classifies_unseen_notices(spark, model):
    scanned_df = scan_licenses(
        create_docs_df(spark, enumerate(LICENSE_NOTICE_CASES)), model
    )

    assert dict(collect_tuples(scanned_df, "text", "licenses")) == LICENSE_NOTICE_CASES


def test_line_wrapping_does_not_affect_detection(spark, model):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    )
    expected = {}
    for notice, families in {
        mit: ["MIT"],
        bsd: ["BSD"],
        **LICENSE_NOTICE_CASES,
    }.items():
        for width in (12, 20, 30, 45, 72, 78):
            lines = textwrap.wrap(notice, width)
            expected["\n".join([prose(width, 30), *lines, "", prose(1, 30)])] = families
            expected["".join(f" * {line}\r\n" for line in lines)] = families
    scanned_df = scan_licenses(create_docs_df(spark, enumerate(expected)), model)

    assert dict(collect_tuples(scanned_df, "text", "licenses")) == expected


def test_passages_do_not_cross_paragraph_or_document_boundaries(spark, model):
    texts = [
        "We discussed all rights\n\nreserved seats are few",
        "All rights",
        "reserved",
    ]
    scanned_df = scan_licenses(
        create_docs_df(spark, enumerate(texts)).coalesce(1), model
    )

    assert collect_tuples(scanned_df, "licenses") == [([],)] * 3


def test_accuracy_and_calibration_on_held_out_examples(model):
    rng = random.Random(99)
    background = [prose(f"fresh {i}", 30) for i in range(300)]
    names = [*LICENSE_NAMES] * 30
    texts = [
        embed_in_prose(compose_notice(name, rng), background, rng) for name in names
    ]
    labels = [CLASSES.index(name) for name in names + [UNKNOWN] * len(background)]
    probabilities = model.probabilities(pa.array(texts + background))
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)

    assert accuracy >= 0.98
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.03)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    text = "First line\nGNU Lesser Library LGPL"
    (row,) = scan_licenses(create_docs_df(spark, [(1, text)]), model).collect()

    assert [(f.paragraph, f.family, f.confirmed) for f in row.findings] == [
        (1, "LGPL", False)
    ]
    assert row.licenses == []


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_documents(),
        (20, "Filler.\n" * 50_000 + "Released under the MIT License."),
    ]
    docs_df = create_docs_df(spark, rows, ["licenses", "findings"])
    empty_corpus_model = fit_license_model(docs_df.limit(0))

    for license_model in (model, empty_corpus_model):
        assert collect_tuples(scan_licenses(docs_df, license_model), "licenses") == [
            ([],)
        ] * 10 + [(["MIT"],)]
    assert scan_licenses(docs_df.limit(0), model).isEmpty()


def test_query_finds_exactly_the_declared_licenses(spark, medium_dir):
    assert dict(
        collect_tuples(
            queries.document_licenses(spark, medium_dir), "doc_id", "licenses"
        )
    ) == {
        doc_id: sorted(
            family
            for phrase, family in DECLARED_LICENSE_CASES.items()
            if phrase in text
        )
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
