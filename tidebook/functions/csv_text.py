"""Parse a column of CSV payloads, each with its own header.

``from_csv`` needs one schema for all rows and one record per value, so it cannot read payloads
whose columns differ. Payloads without quotes, the common case, use a fast path of two splits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    concat,
    exists,
    get,
    inline,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

EMPTY = "empty"
MALFORMED = "malformed"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_FIELD = rf"\G({_FIELD}),"
_NEXT_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_WELL_FORMED_CSV = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_QUOTED_START = rf'\A"({_QUOTED_CONTENT})"'


def parse_csv(text: Column) -> Column:
    """Parse a CSV payload into ``header``, ``records`` and ``defect`` columns within a ``select``.

    ``records`` holds the data rows as arrays of unquoted fields. ``defect`` is ``'empty'`` for a
    payload with no records, ``'malformed'`` for an unclosed quote or a row with more fields than
    the header, and otherwise null. A byte order mark and empty lines are ignored.

    Returns a single-row generator so that downstream filters cannot make Spark reparse the payload.
    """
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    records = _evaluate_once(coalesce(without_bom, lit("")), _records)
    return inline(transform(records, _build_csv_struct))


def cell(record: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty, missing or the position is 0."""
    return nullif(get(record, position.cast("int") - 1), lit(""))


def field_count(line: Column) -> Column:
    """Count the fields in a CSV record."""
    return array_size(_split_fields(line))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(_WELL_FORMED_CSV)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``[func(value)]``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)


def _records(text: Column) -> Column:
    """Split CSV text into one array of fields per record, or return null if a quote is unclosed."""
    plain_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    quoted_lines = regexp_extract_all(text, lit(_NEXT_RECORD))
    lines = when(~text.contains('"'), plain_lines).when(
        text.rlike(_WELL_FORMED_CSV), quoted_lines
    )
    return transform(array_remove(lines, ""), _split_fields)


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD))
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_START, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, _QUOTED_START, "")
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def _build_csv_struct(records: Column) -> Column:
    header = get(records, 0)
    has_extra_fields = exists(records, lambda record: size(record) > size(header))
    defect = when(records.isNull() | has_extra_fields, MALFORMED).when(
        header.isNull(), EMPTY
    )
    data_rows = F.filter(records, lambda _, index: index > 0)
    return struct(
        header.alias("header"), data_rows.alias("records"), defect.alias("defect")
    )
