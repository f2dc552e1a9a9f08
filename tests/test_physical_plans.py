"""Physical plans for the main queries avoid unnecessary scans, shuffles and computation."""

import re

import pytest

from ledgermatch import reconcile
from ledgermatch.plans import audit, matching, receivables, reports
from tests.support import as_if_large, invoice, create_ledger, payment


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Return a function that gets a query's physical plan as if its tables were too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(query):
        with as_if_large():
            query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_reconcile_shuffles_each_table_once_and_rescans_only_for_hot_keys(plan_of):
    plan = plan_of(reports.reconciliation_results)
    hot_key_filters = re.findall(
        r"\) Filter\nInput .*\nCondition : .*CASE WHEN .*xxhash64", plan
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)

    assert count_operators(plan, "Scan parquet") - len(hot_key_filters) == 2
    assert sum("payment_id" in exchange for exchange in exchanges) == 1
    assert sum("_salt" in exchange for exchange in exchanges) == 2


def test_status_counts_prune_unused_columns_from_scans_and_shuffles(plan_of):
    plan = plan_of(reports.status_counts)
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)

    assert "_date" not in plan and "customer_id" not in plan
    assert exchanges and not any("payment_id" in exchange for exchange in exchanges)


def test_closing_date_filter_is_pushed_down_to_both_scans(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of(receivables.receivables_aging))
    )

    assert (
        "LessThanOrEqual(invoice_date" in pushed_filters
        and "LessThanOrEqual(payment_date" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        receivables.payment_running_balance,
        audit.invoice_number_gaps,
        matching.orphan_amount_candidates,
        matching.orphan_typo_candidates,
    ],
)
def test_plan_has_no_nested_loop_join_single_partition_or_row_wise_udf(plan_of, query):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|BatchEvalPython", plan_of(query)
    )


def test_join_partitioning_hash_is_excluded_from_shuffled_columns(spark, capsys):
    reconcile(create_ledger(spark, [invoice("A")], [payment("1", "A")])).explain(
        "formatted"
    )
    shuffled_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )

    assert shuffled_column_counts == ["6", "6"]
