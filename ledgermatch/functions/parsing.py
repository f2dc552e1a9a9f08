"""Strict parsing of raw string fields into their storage types.

Spark's casts are lenient: they accept ``2025-1-1 junk`` as a date. Each parser here validates the
format first, and returns null if and only if the input is null or cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, rpad, rtrim, when

from ledgermatch.schemas import DATE, Dataset

# Accepted formats: YYYY-MM-DD, and a decimal number with optional sign and exponent.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Exponents that a cast cannot handle: amounts that are zero or underflow to zero, such as 0E+50
# and 1E-9999999999, and amounts that overflow.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[^1-9eE]*+[eE]|[eE]-0*+[0-9]{7}"
_OVERFLOW_PATTERN = r"[eE]\+?0*+[0-9]{7}"

CURRENCY_WIDTH = 3


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD calendar date in years 1 to 9999."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse an amount below 10^10 in magnitude, rounding half away from zero to cents."""
    return _parse_decimal(text, "decimal(12,2)")


def parse_unrounded_amount(text: Column) -> Column:
    """Parse an amount at scale 18, with precision low enough that arithmetic keeps that scale."""
    return _parse_decimal(text, "decimal(29,18)")


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    normalized = (
        when(~text.contains("E") & ~text.contains("e"), text)
        .when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .when(~text.rlike(_OVERFLOW_PATTERN), text)
    )
    return when(text.rlike(AMOUNT_PATTERN), normalized.try_cast(decimal_type))


def parse_currency(text: Column) -> Column:
    """Normalize a currency to three characters, only padding or trimming trailing spaces."""
    return when(length(rtrim(text)) <= CURRENCY_WIDTH, rpad(text, CURRENCY_WIDTH, " "))


def parsed_fields(dataset: Dataset) -> list[str]:
    """Return the fields that have a validation rule. Other fields are stored unchanged."""
    return [
        field
        for field, data_type in dataset.types.items()
        if data_type == DATE or field in ("amount", "currency")
    ]


def to_stored_value(dataset: Dataset, field: str) -> Column:
    """Convert the string column ``field`` to its stored representation."""
    text = col(field)
    if dataset.types[field] == DATE:
        return parse_date(text)
    if field == "amount":
        return parse_amount(text)
    if field == "currency":
        return parse_currency(text)
    return text


def get_violated_rule(dataset: Dataset, field: str) -> Column:
    """Return the name of the rule violated by one of ``parsed_fields``; null if valid or null."""
    text = col(field)
    if field == "amount":
        rule = when(text.rlike(AMOUNT_PATTERN), "amount_overflow").otherwise(
            "bad_amount"
        )
    else:
        rule = lit("long_currency" if field == "currency" else "bad_date")
    return when(text.isNotNull() & to_stored_value(dataset, field).isNull(), rule)
