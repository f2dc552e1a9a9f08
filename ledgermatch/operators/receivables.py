"""Accounts receivable: open balances, aging and customer payment behavior.

Unlike the status report, these reports sum the payments that reference an invoice in the invoice's
currency, including negative payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lead,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from ledgermatch.functions.money import TOTAL_TYPE, total
from ledgermatch.functions.status import (
    AMOUNT_MISMATCH,
    CURRENCY_MISMATCH,
    MATCHED,
    MISSING_INVOICE,
    MISSING_PAYMENT,
    STATUS,
    is_exception,
)
from ledgermatch.operators.joins import has_hot_key, lookup
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.operators.reconcile import (
    get_applied_payments,
    filter_as_of,
    classify_payments,
    join_payments_to_invoices,
    reconcile,
    trim_currencies,
)
from ledgermatch.operators.reports import count_per_status
from ledgermatch.schemas import AMOUNT, PAYMENT_WINDOW_DAYS, DEFAULT_TERM_DAYS, Ledger
from ledgermatch.sources.scratch import materialize

ACCOUNT = ("customer_id", "currency")

# Approximate upper bound on invoices plus payments per settlement task.
RECORDS_PER_TASK = 500_000

# Aging buckets by days past due.
AGING_BUCKETS = {
    "not_due": "days_past_due <= 0",
    "days_1_30": "days_past_due BETWEEN 1 AND 30",
    "days_31_60": "days_past_due BETWEEN 31 AND 60",
    "days_61_90": "days_past_due BETWEEN 61 AND 90",
    "days_over_90": "days_past_due > 90",
}

# Aging buckets for cash, by days since it was received.
CASH_BUCKETS = {
    "days_0_30": "age <= 30",
    "days_31_90": "age BETWEEN 31 AND 90",
    "days_over_90": "age > 90",
}


def payment_timing(ledger: Ledger) -> DataFrame:
    """Return the term, lag and lateness in days for each payment that has an invoice."""
    timing = join_payments_to_invoices(ledger).selectExpr(
        "payment_id",
        "invoice_id",
        "datediff(due_date, invoice_date) AS term_days",
        "datediff(payment_date, invoice_date) AS lag_days",
        "datediff(payment_date, due_date) AS days_late",
    )
    return timing.selectExpr(
        "*",
        f"term_days = {DEFAULT_TERM_DAYS} AS usual_term",
        f"lag_days BETWEEN 0 AND {PAYMENT_WINDOW_DAYS} AS usual_lag",
    )


def invoice_settlement(ledger: Ledger) -> DataFrame:
    """Compare each invoice with the sum of its payments, so that instalments count as paid.

    The partition count scales with the ledger to bound the invoices per task. Only hot keys are
    pre-aggregated before the shuffle: other keys would fill memory and barely reduce the row count.
    """

    def aggregate_payments(df: DataFrame) -> DataFrame:
        return df.groupBy("invoice_id", "paid_in").agg(
            F.sum("payments").alias("payments"),
            F.sum("paid").alias("paid"),
            F.max("last_date").alias("last_date"),
        )

    invoices, payments = trim_currencies(ledger)
    parallelism = invoices.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (invoices.count() + payments.count()) // RECORDS_PER_TASK + 1, parallelism
    )
    is_hot = has_hot_key(payments, "invoice_id")
    receipts = payments.selectExpr(
        "invoice_id",
        "currency AS paid_in",
        "1L AS payments",
        "amount AS paid",
        "payment_date AS last_date",
    )
    preaggregated = receipts.filter(~is_hot).union(
        aggregate_payments(receipts.filter(is_hot))
    )
    payment_totals = aggregate_payments(
        preaggregated.repartition(num_partitions, "invoice_id")
    )
    same_currency = col("paid_in") == col("currency")
    invoice_totals = (
        invoices.repartition(num_partitions, "invoice_id")
        .join(payment_totals.hint("merge"), "invoice_id", "left")
        .groupBy("invoice_id", "currency", col("amount").alias("invoice_amount"))
        .agg(
            zeroifnull(F.sum(when(same_currency, col("payments")))).alias(
                "payment_count"
            ),
            total("paid", same_currency).alias("paid_amount"),
            F.max(when(same_currency, col("last_date"))).alias("last_payment_date"),
            zeroifnull(F.sum("payments")).alias("all_payments"),
        )
    )
    return invoice_totals.selectExpr(
        "* EXCEPT (all_payments)",
        f"CAST(invoice_amount - paid_amount AS {TOTAL_TYPE}) AS open_amount",
        """CASE WHEN payment_count = 0 THEN 'unpaid'
                WHEN paid_amount = invoice_amount THEN 'settled'
                WHEN paid_amount < invoice_amount THEN 'underpaid'
                ELSE 'overpaid' END AS settlement""",
        "all_payments - payment_count AS other_currency_payments",
    )


def running_balances(ledger: Ledger) -> DataFrame:
    """Return the invoice's open balance after each payment, and flag the first to clear it."""
    payments = materialize(
        get_applied_payments(ledger).select(
            "payment_id",
            "invoice_id",
            "payment_date",
            "payment_amount",
            "invoice_amount",
        )
    )
    balances = materialize(
        OrderedGroups.of(
            payments, by=["invoice_id"], order=["payment_date", "payment_id"]
        )
        .accumulate(
            sums={"payment_number": lit(1), "paid_so_far": col("payment_amount")}
        )
        .rows()
        .select(
            "payment_id",
            "invoice_id",
            "payment_number",
            col("paid_so_far").cast(TOTAL_TYPE),
            expr("invoice_amount - paid_so_far").cast(TOTAL_TYPE).alias("open_amount"),
        )
    )
    fully_paid = balances.filter("open_amount <= 0").groupBy("invoice_id")
    first_fully_paid = fully_paid.agg(F.min("payment_number").alias("first_number"))
    return lookup(balances, first_fully_paid, "invoice_id").selectExpr(
        *balances.columns, "payment_number <=> first_number AS first_covers"
    )


def propose_write_offs(
    ledger: Ledger, invoice_limit: Decimal, customer_limit: Decimal
) -> DataFrame:
    """Return partially paid invoices with residuals up to ``invoice_limit`` and flag write-offs.

    Each customer's residuals are ``proposed`` in full, smallest first, while their running total
    stays within ``customer_limit``. Amounts are summed without currency conversion.
    """
    invoices, payments = trim_currencies(ledger)
    payment_totals = payments.groupBy("invoice_id", "currency").agg(
        F.sum("amount").alias("paid")
    )
    residual = expr("amount - paid")
    eligible = materialize(
        invoices.join(payment_totals.filter("paid > 0"), ["invoice_id", "currency"])
        .filter((residual > 0) & (residual <= invoice_limit))
        .select(
            "invoice_id", *ACCOUNT, "due_date", residual.cast(AMOUNT).alias("residual")
        )
    )
    return (
        OrderedGroups.of(
            eligible, by=["customer_id"], order=["residual", "due_date", "invoice_id"]
        )
        .accumulate(sums={"running_total": col("residual")})
        .rows()
        .select(
            "invoice_id", *ACCOUNT, "residual", col("running_total").cast(TOTAL_TYPE)
        )
        .withColumn("proposed", col("running_total") <= customer_limit)
    )


def aging(ledger: Ledger, closing_date: dt.date) -> DataFrame:
    """Return each customer's open amounts at the closing date, by currency and days past due."""
    invoices, payments = trim_currencies(filter_as_of(ledger, closing_date))
    payment_totals = payments.groupBy("invoice_id", "currency").agg(
        F.sum("amount").alias("paid")
    )
    open_invoices = (
        invoices.join(payment_totals, ["invoice_id", "currency"], "left")
        .withColumn("open", expr("amount - coalesce(paid, 0)"))
        .withColumn("days_past_due", datediff(lit(closing_date), "due_date"))
        .filter("open > 0")
    )
    return open_invoices.groupBy(*ACCOUNT).agg(
        count("*").alias("open_invoices"),
        total("open").alias("open_amount"),
        *(
            total("open", expr(cond)).alias(name)
            for name, cond in AGING_BUCKETS.items()
        ),
    )


def unapplied_cash_aging(ledger: Ledger, closing_date: dt.date) -> DataFrame:
    """Summarize payments with no same-currency invoice at the closing date, by status and age."""
    snapshot = trim_currencies(filter_as_of(ledger, closing_date))
    unapplied = (
        classify_payments(snapshot)
        .filter(col(STATUS).isin(MISSING_INVOICE, CURRENCY_MISMATCH))
        .withColumn("age", datediff(lit(closing_date), "payment_date"))
    )
    return unapplied.groupBy(col("payment_currency").alias("currency"), STATUS).agg(
        count("*").alias("payment_count"),
        total("payment_amount").alias("unapplied_amount"),
        *(
            total("payment_amount", expr(cond)).alias(name)
            for name, cond in CASH_BUCKETS.items()
        ),
    )


def rollforward(ledger: Ledger) -> DataFrame:
    """Return opening balance, billing, applied cash and closing balance by currency and month.

    Includes months with no activity between a currency's first and last active months. Payments
    with no same-currency invoice are reported as unapplied and don't reduce the balance.
    """
    ledger = trim_currencies(ledger)
    billed = ledger.invoices.selectExpr(
        "currency", "invoice_date AS day", "'invoiced' AS kind", "amount"
    )
    received = classify_payments(ledger).selectExpr(
        "payment_currency",
        "payment_date",
        "if(payment_currency <=> invoice_currency, 'applied', 'unapplied')",
        "payment_amount",
    )
    kinds = ("invoiced", "applied", "unapplied")
    active_months = (
        billed.union(received)
        .groupBy("currency", trunc("day", "month").alias("month"))
        .agg(*(total("amount", col("kind") == kind).alias(kind) for kind in kinds))
    )
    window = Window.partitionBy("currency").orderBy("month")
    balances = active_months.withColumns(
        {
            "closing": F.sum(expr("invoiced - applied")).over(window),
            "quiet_until": coalesce(
                add_months(lead("month").over(window), -1), "month"
            ),
        }
    )
    all_months = balances.withColumn(
        "month_start", expr("explode(sequence(month, quiet_until, INTERVAL 1 MONTH))")
    ).withColumns({kind: expr(f"if(month_start = month, {kind}, 0)") for kind in kinds})
    return all_months.selectExpr(
        "currency",
        "month_start",
        f"CAST(closing - invoiced + applied AS {TOTAL_TYPE}) AS opening_balance",
        "invoiced",
        "applied",
        f"CAST(closing AS {TOTAL_TYPE}) AS closing_balance",
        "unapplied",
    )


def customer_scorecard(ledger: Ledger) -> DataFrame:
    """Return invoice and status counts, exception rate and mean days late for each customer."""
    results = reconcile(ledger).filter("customer_id IS NOT NULL")
    combined = results.selectExpr(
        "customer_id", STATUS, "datediff(payment_date, due_date) AS days_late"
    ).unionByName(ledger.invoices.select("customer_id"), allowMissingColumns=True)
    return combined.groupBy("customer_id").agg(
        count_if(isnull(STATUS)).alias("invoice_count"),
        *count_per_status(
            [MATCHED, MISSING_PAYMENT, AMOUNT_MISMATCH, CURRENCY_MISMATCH]
        ),
        avg(is_exception().cast("int")).alias("exception_rate"),
        avg(expr("if(days_late < 0, 0, days_late)")).alias("mean_days_late"),
    )


def _account_entries(ledger: Ledger, invoice_date: str) -> DataFrame:
    """Union invoices and their payments as customer account entries, each in its own currency."""
    ledger = trim_currencies(ledger)
    invoices = ledger.invoices.selectExpr(
        "'invoice' AS entry_type",
        "invoice_id AS entry_id",
        *ACCOUNT,
        f"{invoice_date} AS entry_date",
        "amount",
    )
    payments = join_payments_to_invoices(ledger).selectExpr(
        "'payment'",
        "payment_id",
        "customer_id",
        "payment_currency",
        "payment_date",
        "payment_amount",
    )
    return invoices.union(payments)


def customer_statements(ledger: Ledger) -> DataFrame:
    """Number each account's entries by date (invoices first on ties) and add a running balance."""
    entries = materialize(_account_entries(ledger, "invoice_date"))
    signed_amount = expr("if(entry_type = 'invoice', amount, -amount)")
    return (
        OrderedGroups.of(
            entries, by=ACCOUNT, order=["entry_date", "entry_type", "entry_id"]
        )
        .accumulate(sums={"line_number": lit(1), "balance": signed_amount})
        .rows()
        .select(
            "entry_type",
            "entry_id",
            *ACCOUNT,
            "line_number",
            "entry_date",
            signed_amount.alias("signed_amount"),
            col("balance").cast(TOTAL_TYPE),
        )
    )


def oldest_first_allocation(ledger: Ledger) -> DataFrame:
    """Allocate each account's payments to its invoices FIFO, earliest due date first.

    Cumulative sums map an account's invoices to consecutive intervals from 0 to their total, and
    likewise its payments. The allocated amount is the overlap of a payment and an invoice interval.
    Every overlap begins at an interval start, so one sweep-line pass finds all without a range join.
    """
    entries = materialize(_account_entries(ledger, "due_date").filter("amount > 0"))
    intervals = materialize(
        OrderedGroups.of(
            entries, by=[*ACCOUNT, "entry_type"], order=["entry_date", "entry_id"]
        )
        .accumulate(sums={"stop": col("amount")})
        .rows()
        .selectExpr(
            *ACCOUNT, "entry_type", "entry_id", "stop - amount AS start", "stop"
        )
    )

    def get_interval(entry_type: str) -> Column:
        return when(col("entry_type") == entry_type, struct("entry_id", "stop"))

    return (
        OrderedGroups.of(intervals, by=ACCOUNT, order=["start", "entry_type"])
        .accumulate(
            latest={
                "invoice": get_interval("invoice"),
                "payment": get_interval("payment"),
            }
        )
        .rows()
        .filter("invoice.stop > start AND payment.stop > start")
        .select(
            col("payment.entry_id").alias("payment_id"),
            col("invoice.entry_id").alias("invoice_id"),
            *ACCOUNT,
            expr("least(invoice.stop, payment.stop) - start")
            .cast(AMOUNT)
            .alias("allocated"),
        )
    )


def collection_curve(
    ledger: Ledger, horizons: Sequence[int] = (15, 30, 45, 60, 90)
) -> DataFrame:
    """Return the share of each month's billing collected within each horizon, given in days."""
    invoices, payments = trim_currencies(ledger)
    billed = invoices.filter("amount > 0")
    collected = get_applied_payments(Ledger(billed, payments)).selectExpr(
        "invoice_date",
        "currency",
        "payment_amount",
        "datediff(payment_date, invoice_date) AS lag",
    )
    horizon_totals = (
        struct(
            lit(days).alias("within_days"),
            total("payment_amount", col("lag") <= days).alias("collected"),
        )
        for days in horizons
    )
    cohorts = (
        billed.select("invoice_date", "currency", "amount")
        .unionByName(collected, allowMissingColumns=True)
        .groupBy(trunc("invoice_date", "month").alias("month_start"), "currency")
        .agg(
            total("amount").alias("invoiced"), array(*horizon_totals).alias("horizons")
        )
    )
    return cohorts.select("*", inline("horizons")).selectExpr(
        "month_start",
        "currency",
        "within_days",
        "invoiced",
        "collected",
        "double(collected) / double(invoiced) AS collected_share",
    )
