"""Raw field values are either parsed exactly according to the rules or rejected."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql.functions import col

from ledgermatch.functions import parsing, references
from ledgermatch.schemas import INVOICES
from ledgermatch.sources.tables import create_local_dataframe


def applied(spark, column_func, inputs, column="text"):
    df = create_local_dataframe(spark, [(text,) for text in inputs], f"{column} string")
    return dict(map(tuple, df.select(column, column_func(col(column))).collect()))


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        " +12.5 ": "12.50",
        ".5": "0.50",
        "5.": "5.00",
        "1250E-2": "12.50",
        "1e0000000002": "100.00",
        "0E+50": "0",
        "7E-999999": "0",
        "7E-99999999999": "0",
        "9999999999.994": "9999999999.99",
    }

    assert applied(spark, parsing.parse_amount, expected) == {
        text: Decimal(amount) for text, amount in expected.items()
    }


def test_amount_parsing_matches_python_decimal_on_fuzzed_input(spark):
    rng = random.Random(0)
    inputs = {
        "".join(rng.choices("000145999..eE+- ", k=rng.randrange(1, 9)))
        for _ in range(20_000)
    }

    def parse_with_decimal(text):
        try:
            amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return amount if abs(amount) < 10**10 else None

    assert applied(spark, parsing.parse_amount, inputs) == {
        text: parse_with_decimal(text) for text in inputs
    }


def test_invalid_amounts_report_violated_rule(spark):
    malformed = [
        "",
        " ",
        ".",
        "+",
        "NaN",
        "Infinity",
        "4_250",
        "1,5",
        "1e",
        "1.2.3",
        "1\n",
        "\t1",
    ]
    overflowing = ["10000000000", "-9999999999.995", "1E+10", "1E99999999999", "9" * 60]
    overflowing += ["1E2147483647", "12345E2147483645", "1E999999999"]
    expected = dict.fromkeys(malformed, "bad_amount") | dict.fromkeys(
        overflowing, "amount_overflow"
    )
    expected |= {"0": None, None: None}

    def get_amount_violation(_):
        return parsing.get_violated_rule(INVOICES, "amount")

    assert applied(spark, get_amount_violation, expected, "amount") == expected


def test_dates_must_be_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        "2025-01-01 junk",
        "2025-01-01\n",
        "",
    ]

    assert applied(spark, parsing.parse_date, valid + invalid) == dict.fromkeys(
        invalid
    ) | {text: dt.date.fromisoformat(text) for text in valid}


def test_currency_parsing_only_pads_or_trims_trailing_spaces(spark):
    expected = {"USD": "USD", "": "   ", "€": "€  ", "USD  ": "USD", "😀😀😀": "😀😀😀"}
    expected |= dict.fromkeys(["USDX", " USD", "USD\t"])

    assert applied(spark, parsing.parse_currency, expected) == expected


def test_reference_normalization_uppercases_only_ascii_letters(spark):
    expected_normalized = {
        "#inv–0O1": "001",
        "INVINV7": "INV7",
        "ınv-ß1": "NV1",
        "INV": "",
    }
    expected_tokens = {"paid inv-1,INV-1 + ſ2": ["PAID", "INV-1", "2"], "": []}
    expected_numbers = {
        "INV-007": 7,
        "INV-7\n": None,
        "inv-7": None,
        "INV-" + "9" * 19: None,
    }

    assert (
        applied(spark, references.plain_form, expected_normalized)
        == expected_normalized
    )
    assert (
        applied(spark, references.reference_words, expected_tokens) == expected_tokens
    )
    assert (
        applied(spark, references.invoice_number, expected_numbers) == expected_numbers
    )
