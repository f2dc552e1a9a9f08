"""Parsing and normalization of payer-supplied invoice references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    transform,
    upper,
    when,
)

_STANDARD_ID_PATTERN = r"\AINV-([0-9]{1,18})\z"


def plain_form(reference: Column | str) -> Column:
    """Normalize an ID for common payer errors: punctuation, case, O for 0 and the INV prefix."""
    alphanumeric = regexp_replace(reference, "[^A-Za-z0-9]+", "")
    normalized = replace(upper(alphanumeric), lit("O"), lit("0"))
    unprefixed = regexp_extract(normalized, "(?:INV)?(.*)", 1)
    # Fast path: nearly all IDs are well-formed and can skip the normalization above.
    is_standard = rlike(reference, lit(_STANDARD_ID_PATTERN))
    return when(is_standard, substring_index(reference, "-", -1)).otherwise(unprefixed)


def reference_words(reference: Column | str) -> Column:
    """Split a reference into distinct uppercase tokens of ASCII letters, digits and hyphens."""
    tokens = regexp_extract_all(reference, lit("[A-Za-z0-9-]+"), 0)
    return array_distinct(transform(tokens, upper))


def invoice_number(invoice_id: Column | str) -> Column:
    """Extract the number from an ID of the form ``INV-<1 to 18 digits>``; null for other IDs."""
    return regexp_extract(invoice_id, _STANDARD_ID_PATTERN, 1).try_cast("bigint")
