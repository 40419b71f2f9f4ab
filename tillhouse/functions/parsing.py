"""Parse raw strings into typed values. Invalid input becomes null and never raises."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number and date formats. Year 0000 is invalid.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]*\.)?[0-9]+"
FLOAT_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, the anchor rejects a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def _strip_formatting(text: Column, pattern: str, strip_pattern: str) -> Column:
    """Remove ``strip_pattern`` matches. If the result fails ``pattern``, return an empty string, which casts to null.

    Most values already match, and checking that first is three times faster than rewriting every value.
    """
    stripped = F.regexp_extract(
        F.regexp_replace(text, strip_pattern, ""), rf"^{pattern}\z", 0
    )
    return F.when(is_full_match(text, pattern), text).otherwise(stripped)


def _parse_finite_double(text: Column) -> Column:
    return F.nullif(
        F.nullif(text.try_cast("double"), F.lit(math.inf)), F.lit(-math.inf)
    )


def strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed string of ASCII digits that fits in ``data_type``."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text).try_cast(data_type)


def strict_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return _parse_finite_double(F.when(is_full_match(text, FLOAT_PATTERN), text))


def lenient_amount(text: Column) -> Column:
    """Parse an amount after stripping everything except digits, decimal points and signs.

    This handles ``$1,234.50`` correctly, but also parses ``(12.5)`` as 12.5 and ``20%`` as 20.
    """
    return _parse_finite_double(_strip_formatting(text, DECIMAL_PATTERN, r"[^0-9.+-]"))


def lenient_count(text: Column) -> Column:
    """Parse a 32-bit integer after stripping everything except digits and signs.

    This handles ``+7 pcs`` correctly, but also parses ``3.0`` as 30.
    """
    return _strip_formatting(text, INTEGER_PATTERN, r"[^0-9+-]").try_cast("int")


def calendar_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or ``M/d/yyyy`` format, ignoring surrounding spaces."""
    text = F.trim(text)
    return (
        F.when(is_full_match(text, ISO_DATE_PATTERN), text)
        .when(
            is_full_match(text, US_DATE_PATTERN),
            F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )
