"""License notice templates and helpers that generate synthetic training examples from them."""

from __future__ import annotations

import random
from collections.abc import Sequence

# Names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": [
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
        "BSD-style license",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ],
    "MIT": ["MIT License", "Expat License", "MIT"],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "proprietary": [],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
}

# License grant templates, each mapped to the prefixes that may precede it.
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This file is",
    "The text is",
    "Content is",
)
_VERBS = ("licensed", "released", "distributed", "published", "available", "provided")
_GRANT_PREFIXES = [f"{subject} {verb}" for subject in _SUBJECTS for verb in _VERBS]
GRANTS = {
    "under {}": _GRANT_PREFIXES,
    "under the {}": _GRANT_PREFIXES,
    "under a {}": _GRANT_PREFIXES,
    "terms of the {}": [
        "This program is free software: you can redistribute it and/or modify it under the",
        "This Source Code Form is subject to the",
        "Made available under the",
    ],
    "governed by a {}": ["Use of this source code is"],
    "License: {}": [""],
    "SPDX-License-Identifier: {}": [""],
}

# Regexes for a negated grant and for the separator between names in a list of licenses. Both
# expect lowercase text without punctuation.
NEGATION_PATTERN = (
    rf"\b(?:not|cannot|never|no longer|\w+n t) (?:be |been )?(?:{'|'.join(_VERBS)}) "
    r"under (?:the terms of )?(?:the |a )?"
)
NAME_SEPARATOR_PATTERN = (
    r"(?: (?:version|v?\d+|only|or later)\b)*(?: (?:and|or)\b)*(?: (?:the|a)\b)?"
)

# Excerpts from the license texts that identify a family without naming it.
CLAUSES = {
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS'
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ],
}

# Version suffixes that often follow a notice.
_VERSION_SUFFIXES = (
    "",
    "",
    "version 2",
    "version 3",
    "Version 2.0",
    "4.0",
    "4.0 International",
    "or later",
)

# Sentences that share vocabulary with notices but do not grant a license.
HARD_NEGATIVES = [
    "You need a license to drive a truck.",
    "The restaurant is licensed under the laws of the state.",
    "The prisoner was released under the terms of the agreement.",
    "The album was published under a different name.",
    "The general public is not admitted.",
    "They studied at MIT and teach creative writing.",
    "The Apache web server is free software; version 2.0 is available.",
    "All seats are reserved.",
    "All people have the same rights.",
    "The House of Commons voted on the public library.",
    "Copyright law protects source code and documentation.",
    "See the license file for the terms of use.",
    "The domain is open to the public.",
    "It compiles with the GNU tools on BSD and runs in Mozilla and Eclipse.",
    "Permission is required to copy or modify this file.",
]


def get_templates(family: str) -> list[str]:
    """Return the templates used to confirm a predicted license family."""
    grant_phrases = [
        grant.format(name) for name in LICENSE_NAMES[family] for grant in GRANTS
    ]
    return grant_phrases + CLAUSES.get(family, [])


def get_vocabulary_texts() -> list[str]:
    """Return all texts in this module, for building the model's vocabulary."""
    notices = [text for family in LICENSE_NAMES for text in get_templates(family)]
    prefixes = [
        prefix for grant_prefixes in GRANTS.values() for prefix in grant_prefixes
    ]
    return [*notices, *prefixes, *_VERSION_SUFFIXES, *HARD_NEGATIVES]


def compose_notice(family: str, rng: random.Random) -> str:
    """Generate a random license notice for ``family``."""
    if not LICENSE_NAMES[family] or (family in CLAUSES and rng.random() < 0.25):
        return rng.choice(CLAUSES[family])
    grant, prefixes = rng.choice(list(GRANTS.items()))
    name = rng.choice(LICENSE_NAMES[family])
    return (
        f"{rng.choice(prefixes)} {grant.format(name)} {rng.choice(_VERSION_SUFFIXES)}"
    )


def embed_in_prose(sentence: str, prose: Sequence[str], rng: random.Random) -> str:
    """Return ``sentence`` as is or, with 50% probability, inserted into a random ``prose`` text."""
    if not prose or rng.random() < 0.5:
        return sentence
    words = rng.choice(prose).split()
    position = rng.randint(0, len(words))
    return " ".join([*words[:position], sentence, *words[position:]])
