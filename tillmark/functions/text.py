"""Column helpers for splitting CSV lines and for parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKERS = ("", "NaN")

# Possessive quantifiers prevent backtracking, so matching is linear and long lines cannot overflow the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_INTEGER_WITH_ZERO_FRACTION_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed.

    `from_csv` is unsuitable because it needs the field count in advance and silently repairs malformed quotes.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def is_missing(field: Column) -> Column:
    """Check whether a field is one of the `NULL_MARKERS`."""
    return field.isin(*NULL_MARKERS)


def is_digits(field: Column) -> Column:
    """Check whether a field consists of digits with an optional sign."""
    return field.rlike(_INTEGER_PATTERN)


def is_decimal(field: Column) -> Column:
    """Check whether a field is a decimal number with an optional sign, fraction and exponent, and no whitespace."""
    return field.rlike(_DECIMAL_PATTERN)


def parse_number(field: Column, data_type: str) -> Column:
    """Parse a decimal number as `data_type` ("double" or "bigint"), returning null for invalid input.

    A bigint may be written as `24.0` or `2.4e1`, as in spreadsheet and DataFrame exports, but must be an integer
    within range.
    """
    as_double = field.try_cast("double")
    if data_type == "double":
        return F.when(is_decimal(field), as_double)
    as_decimal = field.try_cast("decimal(38,19)")
    is_underflow = (as_decimal == 0) & (as_double != 0)
    return F.when(
        field.rlike(_INTEGER_WITH_ZERO_FRACTION_PATTERN),
        F.substring_index(field, ".", 1).try_cast("bigint"),
    ).when(
        is_decimal(field) & (as_decimal % 1 == 0) & ~is_underflow,
        as_decimal.try_cast("bigint"),
    )


def format_two_decimals(number: Column) -> Column:
    """Format a number with two decimal places, using half-even rounding."""
    return F.call_function("format_number", number, F.lit("0.00"))


def format_percent(rate: Column) -> Column:
    """Format a percentage as a string, such as 28.57%."""
    return F.concat(format_two_decimals(rate), F.lit("%"))
