"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from ledgermatch.llm.frames import repartition_if_small, text_or_empty
from ledgermatch.llm.licenses import fit_license_model, scan_licenses
from ledgermatch.llm.mixing import compute_damped_targets, mix_sources
from ledgermatch.llm.neighbours import nearest_neighbours
from ledgermatch.llm.packing import pack_pieces
from ledgermatch.llm.page_text import extract_main_text
from ledgermatch.llm.quality import fit_quality_model, score_quality
from ledgermatch.llm.repeats import remove_repeats
from ledgermatch.llm.simhash import near_duplicate_groups
from ledgermatch.llm.tables import read_table
from ledgermatch.llm.tokens import tokenize_into_pieces

TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_INTERVAL = 100


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "paired_with", "n_shared"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a SHA-256 of the remainder."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten nearest neighbours per embedding whose id is divisible by ``QUERY_ID_INTERVAL``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_INTERVAL == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_and_score_quality(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families each document declares, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(repartition_if_small(docs), fit_license_model(docs)).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights larger-than-average sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_damped_targets(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within packed 2,048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def is_held_out() -> Column:
    """Return a predicate that is true when ``doc_id`` falls in the 25% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the training split, then run ``score_quality`` on all documents."""
    return score_quality(
        repartition_if_small(docs),
        fit_quality_model(docs, labels.filter(~is_held_out())),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and run ``pack_pieces``, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(
        tokenize_into_pieces(docs, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
