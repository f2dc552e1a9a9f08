"""Match payments without a usable reference to sets of one customer's unpaid invoices.

Given enough invoices, some subset sums to any amount, so an unconstrained subset-sum search would
mostly return false positives. Payers settle their open invoices in order, so candidate sets are
restricted to runs of consecutive open invoices in one account, of any length and age:

* a single invoice;
* a run that starts at the oldest open invoice, or at the first open invoice of its month;
* a run that starts just after a paid invoice, or ends just before one or at the newest invoice;
* for equal payments, a run that continues from the previous payment's, starting at the oldest.

This yields a few candidate sets per invoice, all of which are searched. A set is represented by its
first and last position and its total, and is only expanded to invoices once it has been assigned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    expr,
    lit,
    struct,
    to_json,
    zeroifnull,
)

from ledgermatch.matching.by_amount import (
    AMOUNT_JOIN_KEYS,
    get_matching_results,
    get_open_items,
    exclude_linked_items,
)
from ledgermatch.matching.by_reference import (
    find_referenced_invoices,
    repair_references,
)
from ledgermatch.matching.one_to_one import assign_one_to_one
from ledgermatch.matching.payers import identify_payers
from ledgermatch.operators.joins import KeyBloomFilter, lookup, semi_join
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.operators.receivables import ACCOUNT
from ledgermatch.operators.reconcile import trim_currencies
from ledgermatch.schemas import Ledger
from ledgermatch.session import run_concurrently
from ledgermatch.sources.scratch import materialize

# Infer a customer from the amount alone only if the probability of a chance match is below this.
MAX_COINCIDENCE = 0.01

# That probability is the fraction of cent values in the amount's band taken by other sets' totals.
_BAND_CENTS = 1000

_PLACES_PER_BLOCK = 64
_OWN_MONEY = ("customer_id", *AMOUNT_JOIN_KEYS)
_RUN = (*_OWN_MONEY, "first", "last", "invoice_date")


def match_subsets(
    ledger: Ledger, notices: DataFrame | None = None, results: DataFrame | None = None
) -> DataFrame:
    """Return one row per cleared payment and matched invoice, and one per unmatched payment.

    Each payment is matched only against its customer's invoices. ``identified_by`` records how the
    customer was identified: by the ``payer``'s account in the bank's ``notices``, or by an
    ``amount`` that is unique to their sets and unlikely to match by chance. Of the
    ``candidate_count`` sets, the one issued the fewest ``lag_days`` before the payment is chosen.
    No invoice is used twice: on a conflict, a payment falls back to its nearest available set.
    ``outcome`` is one of:

    * ``cleared``;
    * ``no_set``: no set sums to the payment amount;
    * ``unknown_payer``: matching sets exist, but the payment's customer could not be identified;
    * ``paid_before_billed``: every candidate set has an invoice issued after the payment;
    * ``contested``: every set billed by the payment date has an invoice another payment cleared.

    Args:
        results: the precomputed output of ``get_matching_results`` for the ledger, if available.
    """
    if results is None and notices is not None:
        results = get_matching_results(ledger)
    open_items, payers = run_concurrently(
        ledger.invoices.sparkSession,
        lambda: _exclude_reference_matches(ledger, results),
        lambda: None if notices is None else identify_payers(ledger, notices, results),
    )
    indexed_invoices = _with_running_totals(
        trim_currencies(ledger).invoices, open_items.invoices
    )
    runs = materialize(_build_anchored_runs(indexed_invoices))
    payments = materialize(_with_customer(open_items.payments, payers, runs))

    identified = payments.filter("customer_id IS NOT NULL")
    prefiltered = KeyBloomFilter(identified, _OWN_MONEY).candidates(runs)
    candidates = semi_join(prefiltered, identified, _OWN_MONEY).union(
        _build_chained_runs(indexed_invoices, identified)
    )
    candidates = materialize(candidates.distinct())
    assignments = _assign_iteratively(candidates, identified)
    with_counts = _with_candidate_count(payments, candidates)
    cleared = lookup(
        _expand_sets_to_invoices(assignments, indexed_invoices),
        with_counts,
        "payment_id",
        "inner",
    )
    unmatched = with_counts.join(assignments, "payment_id", "left_anti")
    return _with_outcome(cleared.unionByName(unmatched, allowMissingColumns=True))


def _exclude_reference_matches(ledger: Ledger, results: DataFrame | None) -> Ledger:
    """Return the open items not matched by a repaired or free-text reference."""
    unpaid, orphans = get_open_items(ledger, results)
    repaired = repair_references(orphans, ledger.invoices).filter("candidate_count = 1")
    referenced = find_referenced_invoices(orphans, ledger.invoices).select(
        "payment_id", "invoice_id"
    )
    links = materialize(
        referenced.union(repaired.select("payment_id", "matched_invoice_id"))
    )
    return exclude_linked_items(Ledger(unpaid, orphans), links)


def _with_running_totals(invoices: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Return open invoices with their position (``place``) and running total (``reach``).

    Both are per account. Open invoices with no paid invoice between them share a ``stretch`` id.
    """
    billed = invoices.filter("customer_id != '' AND amount > 0").drop("due_date")
    unpaid_filter = KeyBloomFilter(
        materialize(unpaid.selectExpr("invoice_id", "1 AS open")), "invoice_id"
    )
    open_amount = expr("if(open = 1, amount, NULL)")
    flagged = materialize(
        unpaid_filter.lookup(billed, "left").withColumn("amount", open_amount)
    )
    is_open = zeroifnull("open")
    sums = {"place": is_open, "reach": zeroifnull("amount"), "stretch": 1 - is_open}
    ordered = OrderedGroups.of(
        flagged, by=ACCOUNT, order=["invoice_date", "invoice_id"]
    )
    return materialize(ordered.accumulate(sums=sums).rows().filter("open = 1"))


def _build_anchored_runs(indexed_invoices: DataFrame) -> DataFrame:
    """Build the runs that start or end at each invoice, using differences of running totals."""
    boundaries = indexed_invoices.selectExpr(
        *ACCOUNT,
        "stretch",
        "trunc(invoice_date, 'month') AS month",
        "struct(place, reach - amount AS before, reach, invoice_date) AS own",
    )
    stretch_bounds = boundaries.groupBy(*ACCOUNT, "stretch").agg(
        F.min("own").alias("stretch_start"), F.max("own").alias("stretch_end")
    )
    month_starts = boundaries.groupBy(*ACCOUNT, "month").agg(
        F.min("own").alias("month_start")
    )
    anchored = lookup(
        lookup(boundaries, stretch_bounds, [*ACCOUNT, "stretch"]),
        month_starts,
        [*ACCOUNT, "month"],
    )

    def build_run_expr(start: str | None, end: str) -> str:
        first, prior_total = (
            (f"{start}.place", f"{start}.before") if start else ("1L", "0")
        )
        return f"""struct({first} AS first, {end}.place AS last, {end}.invoice_date,
                          try_cast({end}.reach - {prior_total} AS decimal(12,2)) AS amount)"""

    runs_to_current = [
        build_run_expr(start, "own")
        for start in ("own", None, "month_start", "stretch_start")
    ]
    run_exprs = ", ".join([*runs_to_current, build_run_expr("own", "stretch_end")])
    runs = anchored.selectExpr(*ACCOUNT, f"inline(array_distinct(array({run_exprs})))")
    return runs.select(*_RUN).filter("amount IS NOT NULL")


def _build_chained_runs(indexed_invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """For a customer's nth equal payment, build the run spanning n - 1 to n times its amount."""
    payment_groups = OrderedGroups.of(
        payments.filter("amount > 0"), by=_OWN_MONEY, order=["payment_id"]
    )
    repeat_payments = (
        payment_groups.accumulate(sums={"turn": lit(1)}).rows().filter("turn > 1")
    )
    running_totals = indexed_invoices.selectExpr(
        *ACCOUNT, "bigint(reach * 100) AS cents", "place", "invoice_date"
    )

    def join_on_running_total(
        df: DataFrame, multiplier: str, *columns: str
    ) -> DataFrame:
        targets = df.withColumn(
            "cents", expr(f"try_multiply({multiplier}, bigint(amount * 100))")
        )
        boundaries = running_totals.selectExpr(*ACCOUNT, "cents", *columns)
        return lookup(targets, boundaries, [*ACCOUNT, "cents"], "inner")

    with_start = join_on_running_total(
        repeat_payments, "turn - 1", "place + 1 AS first"
    )
    return join_on_running_total(
        with_start, "turn", "place AS last", "invoice_date"
    ).select(*_RUN)


def _with_customer(
    payments: DataFrame, payers: DataFrame | None, runs: DataFrame
) -> DataFrame:
    """Add ``customer_id`` where known, and the count of matching ``sets`` across all customers."""
    amounts = payments.select(*AMOUNT_JOIN_KEYS)
    if payers is None:
        payments = payments.selectExpr("*", "string(NULL) AS payer")
    else:
        payer_ids = payers.selectExpr("payment_id", "customer_id AS payer")
        payments = payments.join(payer_ids, "payment_id", "left")
    banded = runs.withColumn("band", expr(f"amount * 100 DIV {_BAND_CENTS}"))
    prefiltered = KeyBloomFilter(amounts, AMOUNT_JOIN_KEYS).candidates(banded)
    amount_stats = prefiltered.groupBy(*AMOUNT_JOIN_KEYS, "band").agg(
        expr("count(*) AS sets"),
        expr(
            "if(min(customer_id) = max(customer_id), min(customer_id), NULL) AS owner"
        ),
    )
    density = expr(f"(count(DISTINCT amount) - 1) / {_BAND_CENTS} AS chance")
    scored = lookup(
        amount_stats,
        banded.groupBy("currency", "band").agg(density),
        ["currency", "band"],
    )
    return lookup(payments, scored, AMOUNT_JOIN_KEYS).selectExpr(
        "payment_id",
        "payment_date",
        *AMOUNT_JOIN_KEYS,
        "sets",
        f"coalesce(payer, if(chance < {MAX_COINCIDENCE}, owner, NULL)) AS customer_id",
        """CASE WHEN payer IS NOT NULL THEN 'payer'
                WHEN customer_id IS NOT NULL THEN 'amount' END AS identified_by""",
    )


def _assign_iteratively(candidates: DataFrame, payments: DataFrame) -> DataFrame:
    """Assign sets until no open payment has one available. Each pass clears at least one payment.

    Only payments with a rejected proposal are retried, since those without one had no sets left.
    """
    pass_results = []
    while True:
        proposals = _propose_assignments(candidates, payments)
        pass_results.append(
            accepted := materialize(_drop_overlapping_proposals(proposals))
        )
        if accepted.count() == proposals.count():
            break
        payments = proposals.join(accepted, "payment_id", "left_anti").selectExpr(
            "payment_id",
            "date_add(invoice_date, lag_days) AS payment_date",
            *_OWN_MONEY,
        )
        candidates = materialize(
            _filter_available_sets(
                semi_join(candidates, payments, _OWN_MONEY), accepted
            )
        )
        if candidates.isEmpty():
            break
    return reduce(DataFrame.union, pass_results)


def _propose_assignments(candidates: DataFrame, payments: DataFrame) -> DataFrame:
    """Pair payments with candidate sets one-to-one, nearest date first."""
    # Reuse assign_one_to_one by passing each set as an invoice and its account as the currency.
    account_key = to_json(struct(*ACCOUNT))
    sets = candidates.withColumn(
        "invoice_id", concat_ws("/", "first", "last", account_key)
    )
    items = Ledger(sets, payments).map(
        lambda _, df: df.withColumn("currency", account_key)
    )
    assigned = assign_one_to_one(items, max_lag=None).selectExpr(
        "matched_invoice_id AS invoice_id", "payment_id", "lag_days"
    )
    return materialize(sets.join(assigned, "invoice_id").drop("invoice_id"))


def _drop_overlapping_proposals(proposals: DataFrame) -> DataFrame:
    """Greedily select non-overlapping proposals, by earliest end and then smallest set."""

    def select_non_overlapping(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_account, accepted_end = None, 0
        for batch in batches:
            keep_mask = []
            columns = (batch[name].to_pylist() for name in (*ACCOUNT, "first", "last"))
            for *account, first, last in zip(*columns):
                keep_mask.append(account != current_account or first > accepted_end)
                if keep_mask[-1]:
                    current_account, accepted_end = account, last
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    clustered = _cluster_overlapping_sets(proposals).withColumn(
        "set_size", expr("last - first + 1")
    )
    return (
        clustered.repartition(*ACCOUNT, "cluster")
        .sortWithinPartitions(*ACCOUNT, "last", "set_size")
        .mapInArrow(select_non_overlapping, clustered.schema)
    )


def _cluster_overlapping_sets(proposals: DataFrame) -> DataFrame:
    """Label each ``cluster`` of overlapping sets with its first position.

    Partitioning by cluster reduces skew from large accounts.
    """
    endpoints = proposals.selectExpr(
        "*", "stack(2, first, false, last, true) AS (place, is_end)"
    )
    cluster_start = expr("if(depth = 1 AND NOT is_end, place, NULL)")
    return (
        OrderedGroups.of(endpoints, by=ACCOUNT, order=["place", "is_end", "payment_id"])
        .accumulate(sums={"depth": expr("if(is_end, -1, 1)")})
        .accumulate(latest={"cluster": cluster_start})
        .rows()
        .filter("NOT is_end")
        .select(*proposals.columns, "cluster")
    )


def _filter_available_sets(candidates: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the candidate sets that share no invoice with an ``accepted`` set.

    Accepted sets are disjoint, so only the last one starting at or before a candidate's end needs
    to be checked.
    """
    accepted_starts = accepted.selectExpr(
        *_RUN, "first AS place", "false AS is_candidate"
    )
    endpoints = accepted_starts.union(
        candidates.selectExpr(*_RUN, "last AS place", "true AS is_candidate")
    )
    return (
        OrderedGroups.of(
            endpoints, by=ACCOUNT, order=["place", "is_candidate", "first"]
        )
        .accumulate(latest={"claimed": expr("if(is_candidate, NULL, last)")})
        .rows()
        .filter("is_candidate AND first > zeroifnull(claimed)")
        .select(*_RUN)
    )


def _expand_sets_to_invoices(
    assignments: DataFrame, indexed_invoices: DataFrame
) -> DataFrame:
    """Expand assigned sets to invoices, using a binned range join to limit skew from long sets."""
    blocks = assignments.selectExpr(
        *ACCOUNT,
        "payment_id",
        "first",
        "last",
        "set_size",
        "lag_days",
        f"explode(sequence(first DIV {_PLACES_PER_BLOCK}, last DIV {_PLACES_PER_BLOCK})) AS block",
    )
    invoices = indexed_invoices.withColumn(
        "block", expr(f"place DIV {_PLACES_PER_BLOCK}")
    )
    return (
        lookup(invoices, blocks, [*ACCOUNT, "block"], "inner")
        .filter("place BETWEEN first AND last")
        .selectExpr(
            "payment_id",
            "invoice_id",
            "amount AS invoice_amount",
            "set_size",
            "lag_days",
        )
    )


def _with_candidate_count(payments: DataFrame, candidates: DataFrame) -> DataFrame:
    counts = candidates.groupBy(*_OWN_MONEY).agg(
        count("*").alias("own_sets"), F.min("invoice_date").alias("earliest")
    )
    return lookup(payments, counts, _OWN_MONEY).withColumn(
        "candidate_count", expr("zeroifnull(if(customer_id IS NULL, sets, own_sets))")
    )


def _with_outcome(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "payment_id",
        "invoice_id AS matched_invoice_id",
        """CASE WHEN invoice_id IS NOT NULL THEN 'cleared'
                WHEN candidate_count = 0 THEN 'no_set'
                WHEN customer_id IS NULL THEN 'unknown_payer'
                WHEN earliest > payment_date THEN 'paid_before_billed'
                ELSE 'contested' END AS outcome""",
        "candidate_count",
        "customer_id",
        "identified_by",
        "currency",
        "amount AS payment_amount",
        "invoice_amount",
        "set_size",
        "lag_days",
    )
