"""Small ledgers covering each query's edge cases, with hand-calculated expected results.

All records are synthetic, and the invalid ones are corrupted on purpose.
"""

import datetime as dt
from decimal import Decimal as D
from typing import NamedTuple

from tests.support import day, delete, timestamp_at_hour, invoice, payment, upsert


class Example(NamedTuple):
    tables: dict
    columns: list[str]
    rows: list[tuple]


EXAMPLES: dict[str, Example] = {}

JANUARY = day(0)
FEBRUARY = day(31)
MARCH = day(59)
YEAR_END_DAY_OFFSET = 364


def example(query_name, columns, expected_rows, invoices=(), payments=(), **tables):
    tables |= {"raw_invoices": invoices, "raw_payments": payments}
    EXAMPLES[query_name] = Example(tables, columns.split(), expected_rows)


def make_invoice_extracts(*records):
    """Build invoice extract rows from (day offset, key, amount[, field overrides]) tuples."""
    defaults = {
        "customer": "C",
        "issued": "2025-01-01",
        "due": "2025-01-31",
        "currency": "USD",
    }
    rows = []
    for record_id, (day_offset, key, amount, *overrides) in enumerate(records):
        customer, issued, due, currency = (defaults | dict(*overrides)).values()
        rows.append(
            (record_id, day(day_offset), key, customer, issued, due, amount, currency)
        )
    return rows


example(
    "payment_timing",
    "lag_days days_late usual_term usual_lag",
    [
        (-1, -31, True, False),
        (0, -30, True, True),
        (45, 15, True, True),
        (46, 15, False, False),
    ],
    [invoice("A"), invoice("B", term=31)],
    [
        payment(f"{ref}{lag}", ref, paid=lag)
        for ref, lag in zip("AAABa", (-1, 0, 45, 46, 0))
    ],
)
example(
    "invoice_settlement",
    "invoice_id payment_count open_amount settlement other_currency_payments",
    [
        ("A", 2, 0, "settled", 0),
        ("B", 2, 100, "underpaid", 0),
        ("C", 0, 100, "unpaid", 1),
        ("", 1, D("-0.01"), "overpaid", 0),
        ("zero", 0, 0, "unpaid", 0),
    ],
    [*map(invoice, ["A", "B", "C", ""]), invoice("zero", "0")],
    [
        *(payment(f"half{i}", "A", "50") for i in range(2)),
        payment("paid", "B"),
        payment("returned", "B", "-100"),
        payment("lower-case", "C", currency="usd"),
        payment("cent", "", "100.01"),
    ],
)
example(
    "payment_running_balance",
    "payment_id payment_number open_amount first_covers",
    [
        ("10", 1, 40, False),
        ("9", 2, 0, True),
        ("back", 3, 40, False),
        ("again", 4, -1, False),
    ],
    [invoice("A")],
    [
        payment("9", "A", "40"),
        payment("10", "A", "60"),
        payment("back", "A", "-40", paid=20),
        payment("again", "A", "41", paid=21),
        payment("euros", "A", currency="EUR"),
    ],
)
example(
    "receivables_aging",
    "customer_id open_invoices not_due days_1_30 days_31_60 days_61_90 days_over_90",
    [("", 8, 1, 2 + 4, 8 + 16, 32 + 64, 100)],
    [
        *(
            invoice(
                f"I{days_late}", 2**i, customer="", term=YEAR_END_DAY_OFFSET - days_late
            )
            for i, days_late in enumerate((0, 1, 30, 31, 60, 61, 90, 91))
        ),
        invoice("next year", issued=YEAR_END_DAY_OFFSET + 1),
        invoice("credit", "-5"),
    ],
    [
        payment("1", "I91", "28", paid=YEAR_END_DAY_OFFSET),
        payment("2", "I91", paid=YEAR_END_DAY_OFFSET + 1),
    ],
)
example(
    "unapplied_cash_aging",
    "currency reconciliation_status days_0_30 days_31_90 days_over_90",
    [("USD", "missing_invoice", 2, 4 + 8, 16), ("EUR", "currency_mismatch", 0, 0, 100)],
    [invoice("A")],
    [
        *(
            payment(str(age), "?", 2**i, paid=YEAR_END_DAY_OFFSET - age)
            for i, age in enumerate((-1, 30, 31, 90, 91))
        ),
        payment("euros", "A", currency="EUR"),
        payment("applied", "A", "1"),
    ],
)
example(
    "receivables_rollforward",
    "currency month_start opening_balance invoiced applied closing_balance unapplied",
    [
        ("USD", JANUARY, 0, 100, 0, 100, 0),
        ("USD", FEBRUARY, 100, 0, 0, 100, 0),
        ("USD", MARCH, 100, 0, 30, 70, 5),
        ("€", JANUARY, 0, 0, 0, 0, 7),
    ],
    [invoice("A", issued=30)],
    [
        payment("1", "A", 30, paid=59),
        payment("2", "?", 5, paid=89),
        payment("3", "A", 7, "€  "),
    ],
)
example(
    "customer_scorecard",
    "customer_id invoice_count matched_rows missing_payment_rows exception_rate mean_days_late",
    [("C", 2, 1, 1, 0.75, 3.0), ("", 1, 0, 1, 1.0, None)],
    [invoice("A"), invoice("B"), invoice("E", customer="")],
    [
        payment("early", "A", paid=0),
        payment("on the day", "A", "1", paid=30),
        payment("late", "A", currency="EUR", paid=39),
        payment("orphan", "?"),
    ],
)
example(
    "customer_statement",
    "currency line_number entry_type entry_id balance",
    [
        ("USD", 1, "payment", "early", -1),
        ("USD", 2, "invoice", "Z", 99),
        ("USD", 3, "invoice", "a", 199),
        ("USD", 4, "payment", "0", 99),
        ("EUR", 1, "payment", "euros", -100),
    ],
    [invoice("a"), invoice("Z")],
    [
        payment("0", "a", paid=0),
        payment("early", "a", "1", paid=-1),
        payment("euros", "Z", currency="EUR"),
        payment("orphan", "?"),
    ],
)
example(
    "oldest_first_allocation",
    "payment_id invoice_id allocated",
    [("1", "B", 100), ("2", "A", 100), ("2", "C", 50), ("3", "C", 50)],
    [
        invoice("A"),
        invoice("B", term=29),
        invoice("C"),
        invoice("credit", "-9", term=0),
    ],
    [
        payment("0", "A", "-5"),
        payment("1", "credit"),
        payment("2", "A", "150"),
        payment("3", "A", "500"),
        payment("4", "A"),
    ],
)
example(
    "collection_curve",
    "within_days invoiced collected collected_share",
    [(15, 100, 3, 0.03), (30, 100, 7, 0.07), (45, 100, 15, 0.15), (60, 100, 31, 0.31)]
    + [(90, 100, 63, 0.63)],
    [invoice("A"), invoice("credit", "-5")],
    [
        payment(str(i), "A", 2**i, paid=lag)
        for i, lag in enumerate((-1, 15, 16, 45, 46, 90, 91))
    ],
)
example(
    "write_off_proposals",
    "invoice_id residual running_total proposed",
    [
        ("E", 25, 25, True),
        ("A", 25, 50, True),
        ("B", 25, 75, True),
        ("C", 25, 100, True),
    ]
    + [("D", 25, 125, False), ("cent", D("0.01"), D("0.01"), True)],
    [*map(invoice, ["A", "B", "C", "D", "over", "full"]), invoice("E", term=29)]
    + [invoice("cent", customer=""), invoice("unpaid", "5")],
    [payment(key, key, "75") for key in "ABCDE"]
    + [
        payment("1", "over", "74.99"),
        payment("2", "full"),
        payment("3", "cent", "99.99"),
    ],
)

example(
    "top_exceptions",
    "reconciliation_status review_rank invoice_id",
    [("missing_payment", 1, "credit"), ("missing_invoice", 1, "?")]
    + [("missing_payment", i + 2, f"I{i:03d}") for i in range(99)],
    [invoice("credit", "-100.01"), *(invoice(f"I{i:03d}") for i in range(101))],
    [payment("1", "?")],
)
_REASONS_BY_AMOUNT = {
    "-100": "reversal",
    "100.05": "rounding",
    "99.95": "rounding",
    "99.94": "underpaid",
    "100.06": "overpaid",
    "50": "half_paid",
    "50.01": "underpaid",
    "1": "decimal_shift",
    "1000": "decimal_shift",
    "100000": "overpaid",
}
example(
    "mismatch_reasons",
    "payment_id reason",
    [
        *_REASONS_BY_AMOUNT.items(),
        ("1st", "instalment"),
        ("2nd", "instalment"),
        ("odd half", "half_paid"),
    ],
    [*map(invoice, [*_REASONS_BY_AMOUNT, "split"]), invoice("odd", "100.01")],
    [payment(amount, amount, amount) for amount in _REASONS_BY_AMOUNT]
    + [
        payment("1st", "split", 50),
        payment("2nd", "split", 50),
        payment("odd half", "odd", 50),
    ],
)
example(
    "duplicate_payments",
    "payment_id first_payment_id days_after_first still_overpaid",
    [("9", "10", 0, True), ("a", "b", 1, False)],
    [invoice("A"), invoice("B"), invoice("zero", "0")],
    [
        payment("9", "A"),
        payment("10", "A"),
        payment("z1", "zero", 0),
        payment("z2", "zero", 0),
    ]
    + [payment("b", "B"), payment("a", "B", paid=15), payment("back", "B", "-100")],
)
example(
    "duplicate_invoices",
    "invoice_id first_invoice_id group_size has_payment",
    [("a", "B", 2, True), ("B", "B", 2, False)],
    [
        invoice("a"),
        invoice("B", term=60),
        invoice("later", issued=1),
        invoice("c", customer="c"),
    ]
    + [invoice(f"nobody{i}", customer="") for i in range(2)]
    + [invoice(f"zero{i}", "0") for i in range(2)],
    [payment("1", "a", "1", "EUR")],
)
example(
    "payment_reversals",
    "payment_id reversed_payment_id days_between",
    [("n1", "p1", -1), ("n2", "p2", 3), ("n3", None, None)],
    payments=[
        payment("p2", "?"),
        payment("p1", "?"),
        payment("p3", "?", currency="EUR"),
    ]
    + [
        payment(f"n{i}", "?", "-100", paid=day_offset)
        for i, day_offset in enumerate((13, 17, 17), 1)
    ],
)
example(
    "credit_note_offsets",
    "invoice_id offset_invoice_id days_between",
    [("n1", "open", 2), ("n2", None, None)],
    [invoice("paid"), invoice("open", issued=1), invoice("theirs", customer="D")]
    + [invoice(f"n{i}", "-100", issued=3) for i in (1, 2)]
    + [invoice("nobody's", "-100", customer="")],
    [payment("1", "paid")],
)
example(
    "currency_mismatch_conversion",
    "payment_id invoice_usd payment_usd difference_usd",
    [
        ("before any rate", 100, None, None),
        ("half a cent", 100, D("-0.03"), D("-100.03")),
        ("lower case", 100, None, None),
    ],
    [invoice("A")],
    [
        payment("before any rate", "A", currency="EUR", paid=4),
        payment("half a cent", "A", "-0.02", "EUR", paid=9),
        payment("lower case", "A", currency="usd"),
    ],
    fx_rates=[
        (i, "EUR", day(day_offset), rate and D(rate))
        for i, (day_offset, rate) in enumerate(
            [(5, 9), (5, "1.25"), (8, 0), (9, None), (10, 7)]
        )
    ],
)
example(
    "invoice_number_gaps",
    "first_missing last_missing missing_count payments_in_gap",
    [(3, 5, 3, 2), (7, 7, 1, 0)],
    [*map(invoice, ["INV-1", "INV-2", "INV-002", "inv-3", "INV-4 ", "INV-6", "INV-8"])],
    [
        payment(reference, reference)
        for reference in ["INV-03", "INV-5", "INV-06", "INV-9", "7"]
    ],
)
example(
    "exception_rate_spikes",
    "payment_method payment_date baseline_rate z_score is_spike",
    [(method, day(0), None, None, False) for method in ("", "card", "check")]
    + [("", day(28), 0.5, 3.0, False), ("card", day(1), 0.5, 4.0, True)]
    + [("check", day(29), None, None, False)],
    [invoice("A")],
    [
        payment(f"{method}{day_offset}{i}", reference, paid=day_offset, method=method)
        for method, exception_day, count in [
            ("", 28, 9),
            ("card", 1, 16),
            ("check", 29, 16),
        ]
        for day_offset, references in [(0, "A?"), (exception_day, "?" * count)]
        for i, reference in enumerate(references)
    ],
)
_SAMPLING_AMOUNTS = {
    "1": "24999.99",
    "2": "0.01",
    "3": "0",
    "4": "-100000",
    "5": "49999.99",
}
example(
    "audit_sample",
    "payment_id running_amount hits",
    [("2", 25_000, 1), ("4", 125_000, 2)],
    [invoice(key, amount) for key, amount in _SAMPLING_AMOUNTS.items()],
    [
        payment("0", "?", "90000"),
        *(payment(key, key, amount) for key, amount in _SAMPLING_AMOUNTS.items()),
    ],
)

example(
    "summary_breakdown",
    "month_start currency reconciliation_status row_count invoice_total difference",
    [
        (month, currency, status, 2, 200, -190)
        for month in (JANUARY, None)
        for currency in ("€", None)
        for status in ("currency_mismatch", None)
    ],
    [invoice("A", currency="€  ", issued=30)],
    [payment(key, "A", "5", paid=31) for key in "12"],
)
example(
    "month_end_reconciliation",
    "cutoff_date reconciliation_status row_count difference",
    [
        (dt.date(2025, 11, 30), "missing_payment", 1, -100),
        (dt.date(2025, 11, 30), "missing_invoice", 1, 100),
        (dt.date(2025, 12, 31), "matched", 2, 0),
    ],
    [invoice("A", issued=333), invoice("B", issued=334), invoice("C", issued=365)],
    [payment("1", "A", paid=YEAR_END_DAY_OFFSET), payment("2", "B", paid=333)],
)
example(
    "frequent_references",
    "invoice_id payments_estimate has_invoice",
    [("", 4, False), ("A", 5, True)],
    [invoice("A")],
    [payment(str(i), "" if i < 4 else "A" if i < 9 else str(i)) for i in range(2000)],
)

_WEEKLY_EXTRACTS = make_invoice_extracts(
    (0, "same", "12.5"),
    (0, "edited", "1"),
    (0, "gone", "1"),
    (7, "rejected", "n/a"),
    (14, "same", "+12.504"),
    (14, "edited", "2", {"customer": "c"}),
    (14, "", "1"),
)
example(
    "snapshot_changes",
    "extract_date record_key change_type changed_fields",
    [
        (day(14), "edited", "changed", "customer_id,amount"),
        (day(14), "gone", "removed", None),
        (day(14), "", "added", None),
    ],
    invoice_extracts=_WEEKLY_EXTRACTS,
)
example(
    "status_transitions",
    "old_status new_status id_count",
    [
        ("missing_payment", "currency_mismatch", 1),
        ("missing_payment", "missing_payment", 1),
        ("missing_payment", "absent", 1),
        ("absent", "missing_payment", 1),
    ],
    invoice_extracts=_WEEKLY_EXTRACTS,
    payment_extracts=[
        (i, day(14), str(i), "same", "2025-01-01", amount, currency, "")
        for i, (amount, currency) in enumerate(
            [("12.5", "USD"), ("1", "USD"), ("12.5", "EUR")]
        )
    ],
)
example(
    "invoice_history",
    "version_number amount valid_from valid_to",
    [
        (1, 100, None, timestamp_at_hour(2)),
        (2, 1, timestamp_at_hour(2), timestamp_at_hour(2)),
        (3, 1, timestamp_at_hour(4), None),
    ],
    [invoice("A")],
    invoice_changes=[
        upsert(9, invoice("A"), at=1),
        delete(3, "A", at=2),
        *[upsert(2, invoice("A", "1"), at=2)] * 2,
        delete(4, "A", at=3),
        upsert(1, invoice("A", "1"), at=4),
        upsert(5, ("A", None, *invoice("A")[2:]), at=5),
    ],
)
example(
    "closed_period_adjustments",
    "month_start rows_before rows_after adjustment",
    [(JANUARY, 1, 0, -100), (dt.date(2026, 1, 1), 0, 1, 0)],
    [invoice("moved"), invoice("renamed", issued=31)],
    invoice_changes=[
        upsert(1, invoice("moved", issued=396), at=0),
        upsert(2, invoice("new", "0", issued=395), at=0),
        upsert(3, invoice("renamed", customer="D", issued=32), at=0),
    ],
)

_INVALID_EXTRACTS = make_invoice_extracts(
    (0, "", "1.005"),
    (0, "", "1.005"),
    (0, "A", "1.0000", {"customer": "NULL"}),
    (0, "A", "1.00", {"customer": "NULL"}),
    (0, "a", "-5E-3"),
    (0, None, "9999999999.995", {"due": None}),
    (0, None, ""),
    (7, "A", "1"),
)
example(
    "missing_values",
    "record_id field_name record_key",
    [(5, "invoice_id", None), (5, "due_date", None), (6, "invoice_id", None)],
    invoice_extracts=_INVALID_EXTRACTS,
)
example(
    "duplicate_keys",
    "record_key copies versions first_record_id",
    [("", 2, 1, 0), ("A", 2, 2, 2)],
    invoice_extracts=_INVALID_EXTRACTS,
)
example(
    "key_counts",
    "record_count null_keys distinct_keys keys_unique",
    [(7, 2, 3, False), (1, 0, 1, True)],
    invoice_extracts=_INVALID_EXTRACTS,
)
example(
    "rounding_differences",
    "record_id stored_amount rounding_difference",
    [
        (0, D("1.01"), D("0.005")),
        (1, D("1.01"), D("0.005")),
        (4, D("-0.01"), D("-0.005")),
    ],
    invoice_extracts=_INVALID_EXTRACTS,
)
example(
    "extract_verdicts",
    "extract_date faulty_records repeated_keys accepted",
    [(day(0), 2, 2, False), (day(7), 0, 0, True)],
    invoice_extracts=_INVALID_EXTRACTS,
)
_INVOICE_CSV_HEADER = "invoice_id,customer_id,invoice_date,due_date,amount,currency"
example(
    "upload_fault_report",
    "upload_id dataset record_number field_name fault record_key found_text",
    [
        (1, "payments", None, None, "missing_file", None, None),
        (1, "invoices", 1, "amount", "bad_amount", "invoice_id", "1,5"),
        (1, "invoices", 2, "invoice_id", "duplicate_key", "invoice_id", "invoice_id"),
        (1, "invoices", 2, "due_date", "bad_date", "invoice_id", ""),
        (1, "invoices", 2, "currency", "short_record", "invoice_id", None),
        (
            2,
            "invoices",
            None,
            None,
            "unexpected_columns",
            None,
            f"\ufeff{_INVOICE_CSV_HEADER}",
        ),
        (2, "payments", None, None, "unexpected_columns", None, ""),
    ],
    upload_files=[
        (
            *(1, 1, "invoices", "", timestamp_at_hour(0)),
            f'{_INVOICE_CSV_HEADER}\ninvoice_id,,2025-01-01,2025-01-31,"1,5",\n\ninvoice_id,,2025-01-01,,1',
        ),
        (
            2,
            2,
            "invoices",
            "",
            timestamp_at_hour(0),
            f"\ufeff{_INVOICE_CSV_HEADER}\r\nshort",
        ),
        (3, 2, "payments", "", timestamp_at_hour(0), ""),
    ],
)

example(
    "tiered_matching",
    "payment_id tier invoice_count matched_invoice_id",
    [
        ("exact", "exact", 1, "INV-1"),
        ("repaired", "repaired", 1, "INV-1"),
        ("remittance", "remittance", 2, "INV-2"),
        ("short", "unmatched", 0, None),
        ("day 45", "amount", 1, "X"),
        ("day 46", "unmatched", 0, None),
    ],
    [*map(invoice, ["INV-1", "INV-2", "INV-3"]), invoice("X", "7"), invoice("Y", "8")],
    [
        payment("exact", "INV-1", "1"),
        payment("repaired", "inv-1"),
        payment("remittance", "INV-3 INV-2", "200"),
        payment("short", "INV-3 INV-2"),
        payment("day 45", "", "7", paid=45),
        payment("day 46", "", "8", paid=46),
    ],
)
example(
    "orphan_reference_repair",
    "payment_reference candidate_count matched_invoice_id new_status",
    [
        ("inv 1o", 1, "INV-10", "matched"),
        ("2", 2, None, None),
        ("#3", 1, "3", "currency_mismatch"),
    ],
    [*map(invoice, ["INV-10", "INV-2", "inv.2", "INV"]), invoice("3", "1", "EUR")],
    [payment(ref, ref) for ref in ["inv 1o", "2", "#3", "INVINV3", "--", "INV-010"]],
)
example(
    "remittance_matching",
    "payment_id named_invoice_id named_count named_total covers_all",
    [("1", "A-1", 2, 200, True), ("1", "B", 2, 200, True), ("2", "E", 1, 100, False)],
    [invoice("A-1"), invoice("B"), invoice("c"), invoice("E", currency="EUR")],
    [payment("1", "a-1, b/B and c", "200"), payment("2", "e A-1-"), payment("3", "B")],
)
example(
    "orphan_amount_candidates",
    "payment_id candidate_count best_invoice_id lag_days",
    [("-1", 0, None, None), ("0", 1, "old", 0), ("45", 3, "B", 44), ("46", 2, "B", 45)],
    [
        invoice("old"),
        invoice("a", issued=1),
        invoice("B", issued=1),
        invoice("paid", issued=2),
    ],
    [
        payment("pays", "paid", "1"),
        *(payment(str(lag), "?", paid=lag) for lag in (-1, 0, 45, 46)),
    ],
)
example(
    "orphan_payer_identification",
    "payment_id payer_account customer_id evidence_count top_count",
    [("x", "mostly C", "C", 3, 2), ("y", "tied", None, 2, 1), ("z", None, None, 0, 0)],
    [invoice("A"), invoice("B", customer="D"), invoice("E", customer="")],
    [*map(payment, "123456xyz", "AABABE???"), payment("7", "A", "1")],
    payment_payers=[
        (i, *payer_row)
        for i, payer_row in enumerate(
            zip("y123xz4567yz", ["mostly C"] * 6 + ["tied"] * 5 + [""])
        )
    ],
)
example(
    "misapplied_payments",
    "payment_id candidate_count suggested_invoice_id",
    [("1", 3, "B")],
    [
        invoice(key, "7", issued=day_offset)
        for key, day_offset in zip("AaBL", (0, 14, 14, 15))
    ]
    + [invoice("quoted"), invoice("theirs", "7", customer="D")]
    + [invoice("nobody's", customer=""), invoice("nobody's too", "7", customer="")],
    [payment("1", "quoted", "7"), payment("2", "nobody's", "7")],
)
example(
    "lump_sum_matching",
    "payment_id excess extra_invoices first_invoice_id last_invoice_id",
    [("two", 3, 2, "C", "E"), ("one", 1, 1, "C", "C")],
    [
        *map(invoice, "ABCDE", ["1", "100", "1", "-9", "2"]),
        invoice("F", "4", issued=15),
    ],
    [
        *map(
            payment,
            ["one", "two", "skips", "too early"],
            "BBBB",
            ["101", "103", "102", "107"],
        )
    ],
)
example(
    "settlement_groups",
    "group_id invoice_count payment_count invoice_total is_balanced",
    [("A", 3, 3, 300, True), ("X", 2, 1, 200, False)],
    [*map(invoice, "ABCXZ"), invoice("Y", currency="EUR")],
    [*map(payment, "1234", ["a b", "B,C", "C", "z z"]), payment("5", "X Y", "200")],
)
