"""Strict parsing of individual CSV records.

``from_csv`` silently accepts malformed quoting, and fails the job on a line with too many fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName, as_column
from runwatch.functions.text import empty_to_null


def is_csv_record(line: ColumnOrName, delimiter: str = ",") -> Column:
    """Check whether a line follows RFC 4180 quoting."""
    delimiter_pattern, field_pattern = _build_csv_patterns(delimiter)
    return as_column(line).rlike(
        rf"\A{field_pattern}(?:{delimiter_pattern}{field_pattern})*+\z"
    )


def csv_field(record: ColumnOrName, index: int, delimiter: str = ",") -> Column:
    """Extract and unquote the field at a zero-based index. Return null if it is missing or empty."""
    delimiter_pattern, field_pattern = _build_csv_patterns(delimiter)
    # A quoted field ends at its closing quote; an unquoted field ends at the next delimiter.
    value_pattern = rf'"?+((?<=")(?:[^"]++|"")*+|[^{delimiter_pattern}]*+)'
    raw_value = F.regexp_extract(
        record,
        rf"\A(?:{field_pattern}{delimiter_pattern}){{{index}}}{value_pattern}",
        1,
    )
    return empty_to_null(F.replace(raw_value, F.lit('""'), F.lit('"')))


def _build_csv_patterns(delimiter: str) -> tuple[str, str]:
    """Return regex patterns for the delimiter and a field.

    Possessive quantifiers keep matching linear and avoid stack overflows.
    """
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    return delimiter_pattern, rf'(?:"(?:[^"]++|"")*+"|[^"{delimiter_pattern}\r\n]*+)'
