"""Strict parsing of single RFC 4180 CSV lines with built-in string functions.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Exports differ in schema, and
every malformed line must be reported to its sender, so lines are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching at linear time and constant stack depth regardless of line length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_CAPTURE = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Column types from narrowest to widest; each accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def is_well_quoted(line: Column) -> Column:
    """Check that every quote opens a field, closes it, or is escaped by doubling inside it."""
    return ~line.contains('"') | line.rlike(_LINE)


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, stripping enclosing quotes but leaving inner quotes escaped.

    Lines without quotes skip the regex extraction.
    """
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CAPTURE), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def unescaped(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by :func:`split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_header(line: Column) -> Column:
    """Parse a header into column names, stripping any BOM. A null, empty or malformed line gives an empty array."""
    header = F.regexp_replace(line, "\\A\ufeff", "")
    column_names = F.transform(split_fields(header), unescaped)
    return F.when((header != "") & is_well_quoted(header), column_names).otherwise(
        F.array().cast("array<string>")
    )


def text_value(field: Column) -> Column:
    """Return the unescaped field, or null if it is empty."""
    return F.when(field != "", unescaped(field))


def numeral_value(field: Column) -> Column:
    """Parse a decimal number as a double, returning infinity on overflow and null for invalid input.

    A plain cast would also accept ``NaN``, ``1d`` or ``0x1p3``.
    """
    return F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def infer_narrowest_type(text: Column) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that can represent ``text``."""
    integer_type_index = (
        F.when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(~text.rlike(_DECIMAL_PATTERN), 3)
        .when(text.rlike(_INTEGER_PATTERN), integer_type_index)
        .otherwise(2)
    )
