"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Only document-level labels are available, so each training line inherits its document's label. Some
training chains concatenate two documents, so the CRF also learns quality transitions within a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgermatch.llm.arrays import lengths_to_offsets
from ledgermatch.llm.crf import LinearChainCRF
from ledgermatch.llm.frames import text_or_empty, sample_by_hash, with_computed_columns
from ledgermatch.llm.line_features import (
    N_LINE_FEATURES,
    build_chain_features,
    extract_line_features,
)

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_LINES = 200_000

# One in this many training documents is appended to the previous document's chain.
_JOINED_EVERY = 8


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Fit the CRF on the ``text`` of documents whose ``quality`` in ``labels`` is 0 or 1.

    Whole documents are sampled by a hash of ``doc_id``, up to ``max_docs`` documents and
    ``max_lines`` total lines. Null ids, other label values and ids with conflicting labels are
    ignored, and duplicate labels count once. With no training examples, every line scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled_labels = broadcast(
        sample_by_hash(valid_labels, col("draw"), max_docs)
        .orderBy("draw")
        .limit(max_docs)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    featurized = with_computed_columns(
        examples,
        "measures array<double>, n_lines bigint",
        _compute_feature_arrays,
        col("text").cast("binary"),
    ).select(
        "draw", xxhash64("text").alias("tie_break"), "label", "n_lines", "measures"
    )
    # The limit below bounds how many rows this unpartitioned window moves to a single partition.
    sort_keys = ["draw", "tie_break"]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        featurized.filter(col("n_lines").between(1, max_lines))
        .orderBy(*sort_keys)
        .limit(max_docs)
        .withColumn("lines_so_far", F.sum("n_lines").over(cumulative_window))
        .filter(col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("lines_so_far")
    )
    n_lines = sample["n_lines"].to_numpy()
    chain_lengths = np.add.reduceat(
        n_lines, np.flatnonzero(np.arange(len(n_lines)) % _JOINED_EVERY != 1)
    )
    features = (
        pc.list_flatten(sample["measures"]).to_numpy().reshape(-1, N_LINE_FEATURES)
    )
    line_labels = np.repeat(sample["label"].to_numpy().astype(np.int64), n_lines)
    return LinearChainCRF.fit(
        build_chain_features(features, chain_lengths), line_labels, chain_lengths
    )


def score_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's full ``text`` without a shuffle. No other column affects the score.

    Adds or replaces:

    - ``line_scores``: the probability that each non-blank line is good.
    - ``score``: the mean line score, weighted by line length; 0 for null or blank text.
    - ``accepted``: whether the score is at least ``threshold``.
    """

    def score_batch(texts: pa.Array) -> tuple:
        lines = extract_line_features(texts.to_pylist())
        good_probs = model.posterior(
            build_chain_features(lines.measures, lines.sizes), lines.sizes
        ).marginals
        doc_indices = np.repeat(np.arange(len(texts)), lines.sizes)
        weighted_sums = np.bincount(doc_indices, good_probs * lines.lengths, len(texts))
        scores = weighted_sums / np.maximum(
            np.bincount(doc_indices, lines.lengths, len(texts)), 1
        )
        line_scores = pa.ListArray.from_arrays(
            lengths_to_offsets(lines.sizes), good_probs
        )
        return line_scores, scores, scores >= threshold

    fields = "line_scores array<double>, score double, accepted boolean"
    return with_computed_columns(
        docs, fields, score_batch, text_or_empty().cast("binary")
    )


def _compute_feature_arrays(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = extract_line_features(texts.to_pylist())
    offsets = lengths_to_offsets(lines.sizes * N_LINE_FEATURES)
    return pa.ListArray.from_arrays(offsets, lines.measures.ravel()), lines.sizes
