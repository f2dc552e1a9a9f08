"""Fuzzy-match payment references to invoices with the same amount and an id 1 or 2 edits away.

Uses the symmetric delete algorithm: two strings within two edits of each other become equal after
deleting up to two characters from each. Joining on these deletion variants finds every such pair at
a fixed cost per id, regardless of the number of invoices. When a block has fewer invoices than an
id has variants, direct comparison is cheaper. Either way, the work per reference is bounded by its
length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, length, levenshtein, sequence, xxhash64

from ledgermatch.matching.by_amount import AMOUNT_JOIN_KEYS
from ledgermatch.operators.joins import lookup
from ledgermatch.schemas import Ledger
from ledgermatch.session import shuffle_partitions

MAX_EDITS = 2

_BLOCKING_KEYS = (*AMOUNT_JOIN_KEYS, "id_length")
_PAIR_KEYS = (*AMOUNT_JOIN_KEYS, "reference", "candidate_invoice_id")


def find_typo_candidates(items: Ledger) -> DataFrame:
    """Return payment-invoice pairs with equal amount and currency and ids 1 or 2 edits apart."""
    invoices = items.invoices.selectExpr(
        *AMOUNT_JOIN_KEYS,
        "invoice_id AS candidate_invoice_id",
        "length(invoice_id) AS id_length",
    )
    payments = items.payments.selectExpr(
        *AMOUNT_JOIN_KEYS, "invoice_id AS reference", "payment_id"
    )
    blocks = invoices.groupBy(*_BLOCKING_KEYS).agg(
        expr("count(*) > id_length * (id_length + 1L) DIV 2 AS is_crowded")
    )
    invoices = lookup(invoices, blocks, _BLOCKING_KEYS, "inner")
    lengths = sequence(length("reference") - MAX_EDITS, length("reference") + MAX_EDITS)
    probes = (
        payments.drop("payment_id").distinct().withColumn("id_length", explode(lengths))
    )
    probes = lookup(probes, blocks, _BLOCKING_KEYS, "inner")

    small_block_pairs = lookup(
        probes.filter("NOT is_crowded").drop("is_crowded"),
        invoices.filter("NOT is_crowded"),
        _BLOCKING_KEYS,
        "inner",
    )
    large_block_pairs = lookup(
        _hash_deletion_variants(probes.filter("is_crowded"), "reference"),
        _hash_deletion_variants(invoices.filter("is_crowded"), "candidate_invoice_id"),
        [*AMOUNT_JOIN_KEYS, "form"],
        "inner",
    )
    fuzzy_matches = (
        small_block_pairs.select(*_PAIR_KEYS)
        .union(large_block_pairs.select(*_PAIR_KEYS))
        .withColumn(
            "edit_distance", levenshtein("reference", "candidate_invoice_id", MAX_EDITS)
        )
        .filter("edit_distance > 0")
        .distinct()
    )
    return lookup(
        payments, fuzzy_matches, [*AMOUNT_JOIN_KEYS, "reference"], "inner"
    ).select("payment_id", "candidate_invoice_id", "edit_distance")


def _hash_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Hash each variant of ``text_col`` with up to ``MAX_EDITS`` characters deleted, as ``form``.

    Deletions are applied left to right, and only to the first in a run of equal characters, which
    avoids most duplicates. Deleting one position past the end is a no-op.
    """
    num_partitions = shuffle_partitions(df)
    # Set the partition count explicitly so AQE doesn't coalesce small partitions before the explode.
    texts = (
        df.select(*AMOUNT_JOIN_KEYS, text_col)
        .distinct()
        .repartition(num_partitions, *AMOUNT_JOIN_KEYS, text_col)
    )
    variants = texts.selectExpr("*", f"{text_col} AS form", "1 AS start")
    for _ in range(MAX_EDITS):
        variants = (
            variants.withColumn(
                "at", expr("explode(sequence(start, length(form) + 1))")
            )
            .filter("at = start OR substr(form, at, 1) != substr(form, at - 1, 1)")
            .selectExpr(
                *texts.columns, "overlay(form, '', at, 1) AS form", "at AS start"
            )
        )
    return variants.select(*texts.columns, xxhash64("form").alias("form"))
