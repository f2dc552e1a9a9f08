"""Column expressions for parsing and serializing RFC 4180 CSV.

Spark's CSV source is too permissive for ledgers. It treats empty and missing fields alike, merges
records when line endings are mixed, and rewrites embedded line breaks when writing CRLF.
These expressions preserve every character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import StringType, StructType

LINE_END = "\r\n"

# Possessive quantifiers prevent backtracking, keeping matching linear in the input length.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+[^,\n]*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,]*+'
_RECORD = rf"(?m)(?d)^(?!\r?$){_FIELD}(?:,{_FIELD})*+"

# Unquotes a field by capturing the text to keep. Each match is the opening quote, text up to an
# escaped (doubled) quote, or the closing quote with its surrounding text.
_QUOTING = r'(?s)\A"|\G([^"]*+")"|\G([^"]*+)"(.*)'


def build_header_line(fields: Sequence[str]) -> str:
    """Build the CSV header for the given column names, without a line terminator."""
    return ",".join(
        '"' + name.replace('"', '""') + '"' if re.search('[,"\r\n]', name) else name
        for name in fields
    )


def starts_with_header(text: Column, fields: Sequence[str]) -> Column:
    """Check that the first line is exactly ``fields`` (same case and order), quoted or not."""
    field_patterns = (
        (re.escape(build_header_line([name])), re.escape(name.replace('"', '""')))
        for name in fields
    )
    header_pattern = ",".join(
        f'(?:{plain}|"{quoted}")' for plain, quoted in field_patterns
    )
    return text.rlike(rf"\A{header_pattern}\r?(?:\n|\z)")


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record starting on this line continues onto the next line."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, stripping any trailing CR left by its line ending."""
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    quote_aware_split = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(line, ","))


def extract_field_values(fields_col: str, names: Sequence[str]) -> list[Column]:
    """Unquote the leading values of a ``split_fields`` array as named columns; null if missing."""

    def unquote(field_expr: str) -> str:
        unquoted = f"regexp_replace({field_expr}, r'{_QUOTING}', '$1$2$3')"
        return f"""if(startswith({field_expr}, '"'), {unquoted}, {field_expr})"""

    return [
        expr(unquote(f"get({fields_col}, {i})")).alias(name)
        for i, name in enumerate(names)
    ]


def csv_field(text: Column) -> Column:
    """Encode text as a CSV field, quoting it only when it contains a comma, quote, CR or LF."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(schema: StructType, fields: Sequence[str]) -> Column:
    """Serialize a row of ``schema`` as a CSV record of ``fields``, without a line terminator.

    Other columns are dropped. Nulls and missing columns are written as empty fields. Dates are
    formatted as YYYY-MM-DD and amounts with two decimal places.
    """

    def serialize_field(name: str) -> Column:
        if name not in schema.names:
            return lit("")
        value = col(name)
        is_string = isinstance(schema[name].dataType, StringType)
        return coalesce(
            csv_field(value) if is_string else value.cast("string"), lit("")
        )

    return concat_ws(",", *map(serialize_field, fields))
