"""Matchers that avoid enumerating candidate pairs agree with brute-force matching."""

import random
from collections import Counter

import pytest

from ledgermatch.matching.by_amount import get_open_items
from ledgermatch.matching.one_to_one import assign_one_to_one
from ledgermatch.plans import matching
from ledgermatch.plans.matching_sql import ORPHAN_TYPO_CANDIDATES
from ledgermatch.sources.tables import read_ledger
from tests.support import (
    as_if_large,
    to_multiset,
    timestamp_at_hour,
    invoice,
    create_ledger,
    collect_tuples,
    payment,
    run_sql,
    write_tables,
)


def match_greedily(open_items):
    invoices, payments = (df.collect() for df in open_items)
    candidates = sorted(
        (lag, payment_row.payment_id, invoice_row.invoice_id, payment_row.amount)
        for payment_row in payments
        for invoice_row in invoices
        if (payment_row.amount, payment_row.currency)
        == (invoice_row.amount, invoice_row.currency)
        and 0
        <= (lag := (payment_row.payment_date - invoice_row.invoice_date).days)
        <= 45
    )
    matches = Counter()
    matched_payment_ids = set()
    matched_invoice_ids = set()
    for lag, payment_id, invoice_id, amount in candidates:
        if (
            payment_id not in matched_payment_ids
            and invoice_id not in matched_invoice_ids
        ):
            matches[payment_id, invoice_id, amount, lag] += 1
            matched_payment_ids.add(payment_id)
            matched_invoice_ids.add(invoice_id)
    return matches


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_one_to_one_matches_greedy_assignment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = match_greedily(get_open_items(read_ledger(spark, data_dir)))

    assert expected
    assert to_multiset(matching.orphan_one_to_one_matching(spark, data_dir)) == expected


@as_if_large()
def test_one_to_one_matches_greedy_assignment_with_identical_amounts(spark):
    rng = random.Random(0)
    day_offsets = [*range(120), *[60] * 60]
    open_items = create_ledger(
        spark,
        [invoice(f"I{i}", issued=rng.choice(day_offsets)) for i in range(300)],
        [payment(f"P{i}", "", paid=rng.choice(day_offsets) + 20) for i in range(350)],
    )

    assert to_multiset(assign_one_to_one(open_items)) == match_greedily(open_items)


def test_typo_candidates_match_sql_for_similar_short_ids_and_long_ids(spark, tmp_path):
    rng = random.Random(0)

    def generate_random_id():
        return "".join(rng.choices("00ab😀é", k=rng.randrange(7)))

    long_id = "INV-" + "7" * 900
    invoice_ids = {generate_random_id() for _ in range(900)} | {
        long_id + "A",
        "B" + long_id,
    }
    references = [generate_random_id() for _ in range(70)] + [
        long_id,
        long_id,
        long_id[3:],
    ]
    data_dir = write_tables(
        tmp_path,
        raw_invoices=[invoice(key) for key in sorted(invoice_ids - set(references))],
        raw_payments=[
            payment(str(i), reference) for i, reference in enumerate(references)
        ],
    )
    expected = to_multiset(run_sql(ORPHAN_TYPO_CANDIDATES, data_dir))

    assert ("70", "B" + long_id, 1) in expected
    assert to_multiset(matching.orphan_typo_candidates(spark, data_dir)) == expected


def test_accuracy_uses_latest_decided_review_per_orphan_pair(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_invoices=[
            invoice("INV-1", "10"),
            invoice("INV-2", "20"),
            invoice("INV-3", "30"),
        ],
        raw_payments=[
            payment("repair", "inv 1", "10"),
            payment("amount", "", "20"),
            payment("lost", "", "7"),
            payment("exact", "INV-3", "30"),
        ],
        match_reviews=[
            (1, "repair", "INV-1", timestamp_at_hour(0), False),
            (2, "repair", "INV-1", timestamp_at_hour(0), True),
            (3, "repair", "INV-1", timestamp_at_hour(5), None),
            (4, "amount", "INV-2", timestamp_at_hour(1), False),
            (5, "amount", "INV-2", timestamp_at_hour(0), True),
            (6, "lost", "INV-2", timestamp_at_hour(0), True),
            (7, "lost", "unknown", timestamp_at_hour(0), True),
            (8, "exact", "INV-3", timestamp_at_hour(0), True),
        ],
    )

    assert sorted(collect_tuples(matching.matching_accuracy(spark, data_dir))) == [
        ("orphan_amount_candidates", 2, 1, 1, 1, 0.5, 0.5),
        ("orphan_one_to_one_matching", 2, 1, 1, 1, 0.5, 0.5),
        ("orphan_reference_repair", 1, 1, 0, 1, 1.0, 0.5),
        ("orphan_subset_matching", 1, 0, 1, 2, 0.0, 0.0),
        ("remittance_matching", 0, 0, 0, 2, None, 0.0),
    ]
