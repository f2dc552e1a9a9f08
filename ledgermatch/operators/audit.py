"""Audit checks for reconciliation exceptions and for issues the status report cannot detect."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from ledgermatch.functions.money import (
    TOTAL_TYPE,
    amount_difference,
    currency_code,
    result_currency,
)
from ledgermatch.functions.references import invoice_number
from ledgermatch.functions.status import STATUS, is_exception
from ledgermatch.operators.joins import lookup, semi_join
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.operators.reconcile import (
    get_applied_payments,
    classify_payments,
    join_payments_to_invoices,
    trim_currencies,
    unpaid_invoices,
)
from ledgermatch.schemas import INVOICES, PAYMENTS, Dataset, Ledger
from ledgermatch.sources.scratch import materialize

_TOP_N_SALT_BUCKETS = 256

# Likely causes of an amount mismatch, in order of precedence.
MISMATCH_REASONS = {
    "reversal": "payment_amount = -invoice_amount",
    "instalment": "paid_in_all = invoice_amount",
    "rounding": "abs(payment_amount - invoice_amount) <= 0.05",
    "half_paid": "abs(2 * payment_amount - invoice_amount) <= 0.01",
    "decimal_shift": """payment_amount IN (10 * invoice_amount, 100 * invoice_amount)
                     OR invoice_amount IN (10 * payment_amount, 100 * payment_amount)""",
    "underpaid": "payment_amount < invoice_amount",
    "overpaid": "payment_amount > invoice_amount",
}


def top_exceptions(results: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` largest exceptions for each status and currency.

    Rows are first ranked within salt buckets, which bounds the input to each group's final ranking.
    """

    def get_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("size"), "invoice_id", "payment_id"
        )
        ranked = df.withColumn("review_rank", row_number().over(window))
        return ranked.filter(col("review_rank") <= limit)

    exceptions = results.filter(is_exception()).select(
        STATUS,
        result_currency().alias("currency"),
        "invoice_id",
        "payment_id",
        amount_difference().alias("amount_difference"),
        F.abs(amount_difference()).alias("size"),
        expr(f"pmod(xxhash64(invoice_id, payment_id), {_TOP_N_SALT_BUCKETS}) AS salt"),
    )
    return get_top_n(
        get_top_n(exceptions, STATUS, "currency", "salt"), STATUS, "currency"
    ).select(
        STATUS,
        "currency",
        "review_rank",
        "invoice_id",
        "payment_id",
        "amount_difference",
    )


def mismatch_reasons(ledger: Ledger) -> DataFrame:
    """Classify each amount mismatch by the first matching rule in ``MISMATCH_REASONS``."""
    keys = ["invoice_id", "currency"]
    instalment_totals = (
        trim_currencies(ledger)
        .payments.groupBy(*keys)
        .agg(count("*").alias("parts"), F.sum("amount").alias("paid_in_all"))
        .filter("parts > 1")
    )
    mismatches = get_applied_payments(ledger).filter("payment_amount != invoice_amount")
    reason = coalesce(
        *(when(expr(rule), name) for name, rule in MISMATCH_REASONS.items())
    )
    return lookup(mismatches, instalment_totals, keys).select(
        "payment_id",
        "invoice_id",
        amount_difference().alias("amount_difference"),
        reason.alias("reason"),
    )


def duplicate_payments(ledger: Ledger) -> DataFrame:
    """Find full payments after an invoice's first, which the status report shows as matched."""
    is_full_payment = col("payment_amount") == col("invoice_amount")
    duplicate_groups = (
        get_applied_payments(ledger)
        .filter("invoice_amount > 0")
        .groupBy("invoice_id", "currency", col("invoice_amount").alias("amount"))
        .agg(
            count_if(is_full_payment).alias("times"),
            F.sum("payment_amount").alias("paid"),
        )
        .filter("times > 1")
    )
    keys = ["invoice_id", "currency", "amount"]
    duplicates = materialize(
        lookup(trim_currencies(ledger).payments, duplicate_groups, keys, "inner")
    )
    first_payments = duplicates.groupBy("invoice_id").agg(
        F.min(struct("payment_date", "payment_id")).alias("first")
    )
    return (
        lookup(duplicates, first_payments, "invoice_id", "inner")
        .filter("payment_id != first.payment_id")
        .selectExpr(
            "payment_id",
            "invoice_id",
            "amount",
            "first.payment_id AS first_payment_id",
            "datediff(payment_date, first.payment_date) AS days_after_first",
            "paid > amount AS still_overpaid",
        )
    )


def duplicate_invoices(ledger: Ledger) -> DataFrame:
    """Find likely duplicate invoices: those with the same customer, date, amount and currency."""
    keys = ["customer_id", "invoice_date", "amount", "currency"]
    invoices = trim_currencies(ledger).invoices.filter(
        "customer_id != '' AND amount != 0"
    )
    duplicate_groups = (
        invoices.groupBy(*keys)
        .agg(
            F.min("invoice_id").alias("first_invoice_id"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    paid_ids = (
        ledger.payments.select("invoice_id").distinct().withColumn("paid", lit(True))
    )
    return (
        lookup(invoices, duplicate_groups, keys, "inner")
        .join(paid_ids, "invoice_id", "left")
        .selectExpr(
            "invoice_id",
            "first_invoice_id",
            "group_size",
            "paid <=> true AS has_payment",
        )
    )


def payment_reversals(payments: DataFrame) -> DataFrame:
    """Match each negative payment to the payment it reverses, if any, by invoice reference."""
    return _match_cancellations(PAYMENTS, payments, within="invoice_id").toDF(
        "payment_id", "invoice_id", "amount", "reversed_payment_id", "days_between"
    )


def credit_note_offsets(ledger: Ledger) -> DataFrame:
    """Match each unpaid credit note to the same customer's unpaid invoice that it offsets, if any.

    Such a pair will never be paid, but the status report shows both as missing a payment.
    """
    unpaid = materialize(unpaid_invoices(ledger).filter("customer_id != ''"))
    return _match_cancellations(INVOICES, unpaid, within="customer_id").toDF(
        "invoice_id", "customer_id", "amount", "offset_invoice_id", "days_between"
    )


def _match_cancellations(
    dataset: Dataset, records: DataFrame, within: str
) -> DataFrame:
    """Return each negative record, the positive record it cancels, and the days between them.

    Among records with the same ``within`` value, currency and absolute amount, the nth negative
    cancels the nth positive, so the two sides are paired by row number.
    """
    keys = [within, "currency", "magnitude"]
    normalized = records.select(
        col(dataset.key).alias("id"),
        col(dataset.date_field).alias("day"),
        "amount",
        within,
        currency_code().alias("currency"),
        F.abs("amount").alias("magnitude"),
    )
    candidates = materialize(
        semi_join(normalized, normalized.filter("amount < 0"), keys)
    )
    numbered = (
        OrderedGroups.of(candidates, by=[*keys, "amount"], order=["day", "id"])
        .accumulate(sums={"turn": lit(1)})
        .rows()
    )
    pairs = numbered.groupBy(*keys, "turn").agg(
        expr("max(struct(id, day)) FILTER (WHERE amount < 0) AS negative"),
        expr("max(struct(id, day)) FILTER (WHERE amount > 0) AS positive"),
    )
    return pairs.filter("negative IS NOT NULL").selectExpr(
        "negative.id",
        within,
        "-magnitude",
        "positive.id",
        "datediff(negative.day, positive.day)",
    )


def forward_fill_rates(fx_rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's rate to every ``day``, up to the latest date in ``fx_rates``."""
    published = (
        fx_rates.filter("usd_per_unit > 0")
        .groupBy(currency_code().alias("currency"), "rate_date")
        .agg(max_by("usd_per_unit", "rate_id").alias("rate"))
    )
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    end_date = coalesce(date_sub(next_date, 1), _last_rate_date(fx_rates))
    return published.withColumn("until", end_date).selectExpr(
        "currency", "explode(sequence(rate_date, until)) AS day", "rate"
    )


def _last_rate_date(fx_rates: DataFrame) -> Column:
    return fx_rates.agg(F.max("rate_date")).scalar()


def convert_mismatches_to_usd(ledger: Ledger, fx_rates: DataFrame) -> DataFrame:
    """Convert both amounts of each currency mismatch to USD, using rates as of the payment date.

    Forward-filling the rates to one row per day turns the as-of join into an equi-join.
    """
    rates = materialize(forward_fill_rates(fx_rates))
    mismatches = (
        join_payments_to_invoices(trim_currencies(ledger))
        .filter("invoice_currency != payment_currency")
        .withColumn("day", least("payment_date", _last_rate_date(fx_rates)))
    )
    for side in ("invoice", "payment"):
        currency_col = f"{side}_currency"
        rate_col = f"{side}_rate"
        usd_amount = expr(
            f"round({side}_amount * if({currency_col} = 'USD', 1, {rate_col}), 2)"
        )
        with_rates = lookup(
            mismatches, rates.toDF(currency_col, "day", rate_col), [currency_col, "day"]
        )
        mismatches = with_rates.withColumn(f"{side}_usd", usd_amount.cast(TOTAL_TYPE))
    return mismatches.selectExpr(
        "payment_id",
        "invoice_id",
        "invoice_usd",
        "payment_usd",
        f"CAST(payment_usd - invoice_usd AS {TOTAL_TYPE}) AS difference_usd",
    )


def invoice_number_gaps(ledger: Ledger) -> DataFrame:
    """Find gaps in the invoice number sequence and count the payments that reference each gap.

    Used numbers are packed into a bitmap of 64-bit words, so only runs of consecutive numbers need
    sorting. Each run, and each referenced number outside all runs, is then assigned to the gap that
    follows the nearest lower used number.
    """
    used_numbers, referenced_numbers = ledger.map(
        lambda _, df: df.select(
            invoice_number("invoice_id").alias("number")
        ).selectExpr(
            "number", "number DIV 64 AS word", "shiftleft(1L, int(number % 64)) AS bit"
        )
    )
    bitmap = materialize(used_numbers.groupBy("word").agg(bit_or("bit").alias("bits")))
    unmatched = (
        lookup(referenced_numbers.filter("number IS NOT NULL"), bitmap, "word")
        .filter("nvl(bits, 0) & bit = 0")
        .groupBy("number")
        .agg(count("*").alias("payments"))
    )
    combined = _find_set_bit_runs(bitmap).unionByName(
        unmatched, allowMissingColumns=True
    )
    number_series = materialize(combined.withColumn("series", lit("INV")))
    gaps = (
        OrderedGroups.of(number_series, by=["series"], order=["number"])
        .accumulate(previous={"used_before": col("run_end")})
        .rows()
        .groupBy("used_before")
        .agg(
            expr("max(number) FILTER (WHERE run_end IS NOT NULL) AS used_after"),
            expr("nvl(sum(payments), 0) AS payments_in_gap"),
        )
    )
    return gaps.filter("used_after > used_before + 1").selectExpr(
        "used_before + 1 AS first_missing",
        "used_after - 1 AS last_missing",
        "used_after - used_before - 1 AS missing_count",
        "payments_in_gap",
    )


def _find_set_bit_runs(bitmap: DataFrame) -> DataFrame:
    """Return the start (``number``) and end (``run_end``) of each run of set bits within a word."""

    def decode_mask_sql(mask: str) -> str:
        return f"filter(sequence(64 * word, 64 * word + 63), n -> getbit({mask}, int(n % 64)) = 1)"

    run_starts = decode_mask_sql("bits & ~shiftleft(bits, 1)")
    run_ends = decode_mask_sql("bits & ~shiftrightunsigned(bits, 1)")
    return bitmap.selectExpr(
        f"inline(arrays_zip({run_starts}, {run_ends})) AS (number, run_end)"
    )


def exception_rate_spikes(
    ledger: Ledger, baseline_days: int = 28, z_threshold: float = 3
) -> DataFrame:
    """Flag daily exception spikes per payment method, by z-score against its trailing rate."""
    daily_counts = (
        classify_payments(ledger)
        .groupBy("payment_method", "payment_date")
        .agg(
            count("*").alias("payment_count"),
            count_if(is_exception()).alias("exception_count"),
        )
    )
    window = (
        Window.partitionBy("payment_method")
        .orderBy(unix_date("payment_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = F.sum("exception_count").over(window) / F.sum("payment_count").over(
        window
    )
    expected = col("payment_count") * col("baseline_rate")
    stddev = sqrt(expected * (1 - col("baseline_rate")))
    z_score = try_divide(col("exception_count") - expected, stddev)
    return (
        daily_counts.withColumn("baseline_rate", baseline)
        .withColumn("z_score", F.round(z_score, 6))
        .withColumn("is_spike", coalesce(col("z_score") > z_threshold, lit(False)))
    )


def monetary_unit_sample(
    ledger: Ledger,
    first_point: Decimal = Decimal(25_000),
    interval: Decimal = Decimal(50_000),
) -> DataFrame:
    """Sample matched payments deterministically, with probability proportional to amount.

    Absolute amounts are accumulated per currency in id order. A payment is selected if its range of
    the running total contains ``first_point`` or a point a multiple of ``interval`` beyond it.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first point must lie within the first interval")
    matched = materialize(
        get_applied_payments(ledger)
        .filter("payment_amount = invoice_amount")
        .selectExpr("payment_id", "invoice_id", "currency", "payment_amount AS amount")
    )

    def count_points_up_to(position: str) -> Column:
        return expr(f"({position} + {interval - first_point:f}) DIV {interval:f}")

    hits = count_points_up_to("running_amount") - count_points_up_to(
        "running_amount - abs(amount)"
    )
    return (
        OrderedGroups.of(matched, by=["currency"], order=["payment_id"])
        .accumulate(sums={"running_amount": F.abs("amount")})
        .rows()
        .select(
            *matched.columns, col("running_amount").cast(TOTAL_TYPE), hits.alias("hits")
        )
        .filter("hits > 0")
    )
