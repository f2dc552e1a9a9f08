"""Generate small tables that cover edge cases and data quality failures.

All data is synthetic, and the invalid records and files are corrupted on purpose.
Values have low cardinality, so ties, duplicates and near matches are common. Keys are skewed:
one invoice has a third of the payments, and one customer has a third of the invoices.
"""

import csv
import random
from decimal import Decimal

from ledgermatch.schemas import INVOICES, PAYMENTS
from tests.support import format_csv, day, timestamp_at_hour, invoice, payment

EDGE_CASE_IDS = [
    "",
    " INV-1 ",
    "inv-2",
    'a,"b"',
    "back\\",
    "請求-7",
    "😀",
    "\uffee",
    "INV-0003",
    "#4",
]
CUSTOMERS = ["BIG", "BIG", "BIG", "c", "C", "", "NULL", "two\nlines", "cr\r\nlf"]
CURRENCIES = ["USD"] * 12 + ["EUR"] * 3 + ["usd", "US ", "   ", "€  "]
METHODS = ["card", "card", "check", "", "card ", 'said "so", twice']
AMOUNTS = [
    *["100.00"] * 6,
    *["50.00", "50.00", "200.00", "150.00", "99.99", "10.00", "1000.00", "0.00"],
    *["-100.00", "-50.00", "25000.00", "9999999999.99"],
]
ISSUE_DAY_OFFSETS = [
    -400,
    0,
    0,
    1,
    30,
    31,
    45,
    46,
    58,
    59,
    90,
    150,
    272,
    273,
    300,
    334,
    364,
    365,
]
PAYMENT_LAG_DAYS = [-40, -1, 0, 0, 10, 15, 16, 30, 31, 45, 46, 91]
AMOUNT_FORMAT_VARIANTS = [
    "+12.50",
    " 12.50 ",
    "1250E-2",
    "12.504",
    "12.505",
    "-.005",
    "5.",
    "1.0000",
]
INVALID_VALUES = {
    "amount": ["", "NaN", "1,5", "4_250", "9999999999.995", "3E+14", "1 2", "١٢"],
    "currency": ["USDX", " USD"],
    "date": ["", "2025-02-30", "2025-1-1", "2025-01-01 ", "0000-01-01", "20250101"],
}


def generate_edge_case_tables(seed):
    """Return the generated rows of every table, keyed by table name."""
    rng = random.Random(seed)
    invoice_ids = [f"INV-{i}" for i in rng.sample(range(1, 260), 170)] + EDGE_CASE_IDS
    invoices = [_generate_invoice(rng, invoice_id) for invoice_id in invoice_ids]
    payments = [_generate_payment(rng, f"P{i}", invoices) for i in range(420)]
    invoice_extracts, payment_extracts = _generate_extracts(
        rng, invoices[:25] + invoices[-10:], payments
    )
    payment_ids = [f"P{i}" for i in range(380, 440)]
    return {
        "raw_invoices": invoices + _FIXED_INVOICES,
        "raw_payments": payments + _FIXED_PAYMENTS,
        "invoice_extracts": invoice_extracts,
        "payment_extracts": payment_extracts,
        "upload_files": _generate_uploads(rng),
        "invoice_changes": _changes(
            rng, invoice_ids[:30] + ["UNKNOWN"], lambda key: _generate_invoice(rng, key)
        ),
        "payment_changes": _changes(
            rng, payment_ids, lambda key: _generate_payment(rng, key, invoices)
        ),
        "match_reviews": [
            (
                i,
                f"P{rng.randrange(430)}",
                rng.choice([*invoice_ids, None, "?"]),
                timestamp_at_hour(-rng.randrange(6000)),
                rng.choice([True, False, None]),
            )
            for i in range(120)
        ],
        "fx_rates": [
            (
                i,
                rng.choice(["EUR", "EUR", "USD", "€"]),
                day(rng.choice(ISSUE_DAY_OFFSETS[1:-3])),
                rng.choice(
                    [None, 0, -1, *map(Decimal, ["1.100050", "0.912345", "1.25"])]
                ),
            )
            for i in range(40)
        ],
        "payment_payers": [
            (
                i,
                f"P{rng.randrange(430)}",
                rng.choice([None, "", "a ", "A", *"abcdefghijkl"]),
            )
            for i in range(600)
        ],
    }


# Cases too rare to generate randomly: a lump sum, a single-candidate match and a cancelled invoice.
_FIXED_INVOICES = [
    *(invoice(f"L{i}", "7.01", customer="lumpy", issued=i) for i in range(4)),
    invoice("SOLE", "77.77"),
    invoice("BILLED", "33.33"),
    invoice("CREDITED", "-33.33", issued=3),
]
_FIXED_PAYMENTS = [payment("", "L0", "21.03"), payment("P-SOLE", "N/A", "77.77")]


def _generate_invoice(rng, invoice_id):
    return invoice(
        invoice_id,
        rng.choice(AMOUNTS),
        rng.choice(CURRENCIES),
        customer=rng.choice(CUSTOMERS),
        issued=rng.choice(ISSUE_DAY_OFFSETS),
        term=rng.choice([30, 30, 30, 0, -5, 60, 27_000]),
    )


def _generate_payment(rng, payment_id, invoices):
    kind = rng.choice(["collective", "plain", "garbled"])
    candidates = {
        "collective": invoices[:1],
        "plain": invoices[::3],
        "garbled": invoices,
    }[kind]
    reference, _, issue_date, _, amount, currency = rng.choice(candidates)
    if kind == "garbled":
        other_reference = rng.choice(invoices)[0]
        reference = rng.choice(
            [
                "UNKNOWN",
                reference.lower().replace("0", "O"),
                reference + "9",
                reference.replace("-", "–"),
                f'paying "{reference}"\nwith thanks',
                f"{reference}, {other_reference};{reference.lower()}",
                f"INV-{rng.randrange(300):04d}",
            ]
        )
    return payment(
        payment_id,
        reference,
        amount if rng.random() < 0.5 else rng.choice(AMOUNTS),
        currency if rng.random() < 0.8 else rng.choice(CURRENCIES),
        paid=(issue_date - day(0)).days + rng.choice(PAYMENT_LAG_DAYS),
        method=rng.choice(METHODS),
    )


def _serialize_record(rng, dataset, record):
    fields = dict(zip(dataset.fields, map(str, record)))
    if rng.random() < 0.15:
        fields["amount"] = rng.choice(AMOUNT_FORMAT_VARIANTS)
    fields["currency"] = fields["currency"].rstrip() + " " * rng.randrange(3)
    return list(fields.values())


def _corrupt_field(rng, dataset, fields):
    target_field = rng.choice(["amount", "currency", dataset.date_field])
    invalid_value = rng.choice(INVALID_VALUES.get(target_field, INVALID_VALUES["date"]))
    return [
        invalid_value if field == target_field else value
        for field, value in zip(dataset.fields, fields)
    ]


def _generate_extracts(rng, invoices, payments):
    """Generate 8 weekly extracts: the 1st, 4th and 8th are invalid, and the 6th has no payments."""
    tables = {INVOICES: [], PAYMENTS: []}
    for week in range(8):
        for dataset, records in (
            (INVOICES, invoices),
            (PAYMENTS, payments[: 60 * (week != 5)]),
        ):
            raw_rows = [
                _serialize_record(rng, dataset, record)
                for record in records
                if rng.random() < 0.85
            ]
            if week == 0 or (week, dataset) == (7, PAYMENTS):
                raw_rows += [
                    _corrupt_field(rng, dataset, fields) for fields in raw_rows[:20]
                ]
                raw_rows += [
                    [rng.choice([value, None]) for value in fields]
                    for fields in raw_rows[:8]
                ]
            if week == 0 or (week, dataset) == (3, INVOICES):
                raw_rows += [
                    raw_rows[0],
                    raw_rows[0],
                    raw_rows[1][:1] + raw_rows[2][1:],
                ]
            rng.shuffle(raw_rows)
            tables[dataset] += [(day(500 + 7 * week), *fields) for fields in raw_rows]
    return (
        [(row_id, *row) for row_id, row in enumerate(rows)] for rows in tables.values()
    )


def _generate_uploads(rng):
    files = []
    for upload_id in range(70):
        invoices = [
            _generate_invoice(rng, key)
            for key in rng.sample(EDGE_CASE_IDS + ["A", "B"], 4)
        ]
        payments = [
            _generate_payment(rng, f"P{i}", invoices) for i in range(rng.randrange(5))
        ]
        for dataset, records in (
            (INVOICES, invoices[: upload_id % 5]),
            (PAYMENTS, payments),
        ):
            slot = rng.choice([dataset.name] * 15 + ["other"])
            csv_text = _generate_csv_text(
                rng, dataset, [_serialize_record(rng, dataset, row) for row in records]
            )
            filename = rng.choice(["März.csv", None])
            files.append(
                (
                    len(files),
                    upload_id,
                    slot,
                    filename,
                    timestamp_at_hour(rng.randrange(99)),
                    csv_text,
                )
            )
    return files


def _generate_csv_text(rng, dataset, records):
    def to_csv(rows, header=dataset.fields):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return format_csv(
            header, rows, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )

    valid_variants = [
        to_csv(records),
        to_csv(records).rstrip("\r\n"),
        to_csv([[], *records, []]),
        to_csv([[*fields, "surplus"] for fields in records]),
    ]
    invalid_variants = [
        None,
        "",
        "\ufeff" + to_csv(records),
        "\n" + to_csv(records),
        to_csv(records, dataset.fields[::-1]),
        to_csv([*records, dataset.fields]),
        to_csv(records + records),
        to_csv([*records, [" "]]),
        to_csv([_corrupt_field(rng, dataset, fields) for fields in records]),
    ]
    return rng.choice(valid_variants * 6 + invalid_variants)


def _changes(rng, keys, make_record):
    rows, latest_by_key = [], {}
    for change_id in rng.sample(range(1000), 150):
        key = rng.choice([keys[0], rng.choice(keys), rng.choice(keys)])
        op = rng.choice(["upsert"] * 7 + ["delete", "delete", "UPSERT", None])
        if key not in latest_by_key or rng.random() < 0.7:
            latest_by_key[key] = make_record(key)
        record = list(latest_by_key[key])
        if op == "delete":
            record[1:] = [None] * 5
        elif rng.random() < 0.1:
            record[rng.randrange(1, 6)] = None
        event_hour = rng.randrange(0, 96, 6)
        metadata = (
            change_id,
            op,
            timestamp_at_hour(event_hour),
            timestamp_at_hour(event_hour + rng.choice([0, -1, 24, 25, 200])),
        )
        rows += [(*metadata, *record)] * rng.choice([1, 1, 1, 3])
    return rows
