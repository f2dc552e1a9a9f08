from collections import Counter

import corpus_pipeline
from ledgermatch.llm.frames import materialize_to_storage
from ledgermatch.llm.tables import read_table
from tests.llm.support import prose, add_extra_columns, write_corpus

PASSAGE = prose("passage", 60)


def write_pipeline_corpus(directory):
    """Write a corpus of clean documents plus cases (IDs 100 and up) that exercise each stage."""
    texts = {doc_id: prose(doc_id, 80) for doc_id in range(60)}
    # Synthetic spam documents.
    texts |= {doc_id: " ".join(["BUY$$$ NOW!!"] * doc_id) for doc_id in range(100, 120)}
    texts |= {200: texts[1], 201: texts[2].replace(" ", "  "), 400: None, 401: ""}
    texts |= {doc_id: f"{prose(doc_id, 80)}\n{PASSAGE}" for doc_id in (300, 301)}
    documents = [
        (
            doc_id,
            text,
            None,
            "hot" if doc_id < 50 else "rare" if doc_id < 300 else None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 100), None) for doc_id in texts if doc_id < 200]
    return (
        write_corpus(directory, documents=[*documents, documents[3]], labels=labels),
        texts,
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir, texts = write_pipeline_corpus(tmp_path)
    conflicting_columns = [
        "document",
        "score",
        "accepted",
        "fingerprint",
        "kept_text",
        "in_mix",
        "length",
    ]
    docs_df = add_extra_columns(
        read_table(spark, data_dir, "documents"), conflicting_columns
    )
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_to_storage(stage(spark, docs_df, data_dir))
        results.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))
    filtered, deduplicated, trimmed, mixed, packed = results
    trimmed_doc = trimmed[-1]

    assert {row.doc_id for row in filtered} >= {*range(60), 200, 300, 301}
    assert {row.doc_id for row in filtered}.isdisjoint([*range(100, 120), 400, 401])
    assert [row.doc_id for row in deduplicated] == [*range(60), 300, 301]
    assert trimmed[:-1] == deduplicated[:-1]
    assert texts[301].startswith(trimmed_doc.text) and trimmed_doc.n_chars == len(
        trimmed_doc.text
    ) < len(prose(301, 80))
    assert Counter(row.source for row in mixed) == {"hot": 34, "rare": 10, None: 2}
    assert {row[name] for row in mixed for name in conflicting_columns} == {"extra"}
    assert [row.doc_id for row in packed] == [row.doc_id for row in mixed]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
