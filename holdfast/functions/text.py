"""Strict parsing of numbers and CSV records. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from holdfast.functions.numeric import ColumnOrName, column, finite_or_null

# Number formats.
WHOLE_NUMBER = "[0-9]{1,9}"
INTEGER = "-?[0-9]{1,9}"
DECIMAL = "-?[0-9]+([.][0-9]+)?"
ANY_NUMBER = "[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]+)([eE][+-]?[0-9]+)?"

# One RFC 4180 field. Possessive quantifiers keep matching linear and prevent stack overflows on
# long strings.
ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
NON_EMPTY_FIELD = r'(?:[^",\r\n]++|"(?:[^"]++|"")++")'


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string, including any trailing newline, matches `pattern`."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_number(text: ColumnOrName, pattern: str, data_type: str = "double") -> Column:
    """Cast the string to `data_type` if it fully matches `pattern`; otherwise return null."""
    return when(full_match(text, pattern), column(text).try_cast(data_type))


def coerce_number(text: ColumnOrName, default: float | None = None) -> Column:
    """Trim and parse a finite number in decimal or scientific notation, or return `default`."""
    return coalesce(finite_or_null(parse_number(trim(text), ANY_NUMBER)), lit(default))


def csv_field_pattern(pattern: str) -> str:
    """Build a regex for an optionally quoted CSV field whose content matches `pattern`."""
    return f'(?:{pattern}|"(?:{pattern})")'


def csv_fields(record: ColumnOrName) -> Column:
    """Split a well-formed CSV record into unquoted fields, converting empty fields to null.

    Avoids `from_csv`, which strips a byte-order mark and truncates records at U+FFFF.
    """
    record = column(record)
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({ANY_FIELD}),"))
    unquoted_fields = transform(raw_fields, _unquote)
    split_fields = split(record, ",")
    fields = when(record.contains('"'), unquoted_fields).otherwise(split_fields)
    return transform(fields, lambda field: when(field != "", field))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
