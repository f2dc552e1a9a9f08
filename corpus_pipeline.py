"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last stage preserve the input columns. Null, empty and duplicate rows are handled as documented
by each stage's operator, and an empty corpus produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from ledgermatch.llm.frames import materialize_to_storage
from ledgermatch.llm.mixing import compute_damped_targets, mix_sources
from ledgermatch.llm.queries import train_and_score_quality, build_packing_plan
from ledgermatch.llm.repeats import remove_repeats
from ledgermatch.llm.simhash import drop_near_duplicates
from ledgermatch.llm.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including blank documents."""
    scored_df = train_and_score_quality(
        _pack_document(docs, "doc_id", "text"), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter("accepted").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest document ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``."""
    n_chars = length("kept_text").cast("bigint")
    updated_document = (
        col("document")
        .withField("text", col("kept_text"))
        .withField("n_chars", n_chars)
    )
    cleaned_df = remove_repeats(_pack_document(docs, "doc_id", "text", hollow="text"))
    return cleaned_df.select(updated_document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources and sort documents by their position in the mix."""
    mixed_df = mix_sources(
        _pack_document(docs, "doc_id", "source"), compute_damped_targets(docs)
    )
    return mixed_df.filter("in_mix").orderBy("slot").select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a sequence and an offset within it."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


def _pack_document(
    docs: DataFrame, *input_cols: str, hollow: str | None = None
) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``document`` struct, safe from overwrites.

    The ``hollow`` column is blanked inside the struct to avoid shuffling it twice.
    """
    document = struct("*").withField(hollow, lit("")) if hollow else struct("*")
    return docs.select(*input_cols, document.alias("document"))
