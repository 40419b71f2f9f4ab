"""String normalization, hashing and formatting."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_SEPARATOR = "||"

# ASCII whitespace other than the space itself, plus the non-breaking space.
_NONSTANDARD_WHITESPACE = r"[\t\n\x0B\f\r\xA0]"
# Padding with more zeros than any double has between its significant digits and the decimal point.
_ZEROS = "0" * 330


def single_spaced(text: Column) -> Column:
    """Trim spaces, then replace each run of ASCII whitespace and each non-breaking space with a single space.

    Trimming happens first, so a leading or trailing tab or non-breaking space remains as a space.
    """
    return F.regexp_replace(F.trim(text), rf"\s\s+|{_NONSTANDARD_WHITESPACE}", " ")


def has_irregular_whitespace(text: Column) -> Column:
    """Check whether :func:`single_spaced` may do more than trim the text. Much cheaper than normalizing it."""
    return text.contains("  ") | text.rlike(_NONSTANDARD_WHITESPACE)


def row_fingerprint(
    columns: Sequence[str], blank_if_null: Collection[str] = ()
) -> Column:
    """Return the SHA-256 hex digest of the columns, cast to strings and joined with ``||``.

    A null is skipped along with its separator, unless its column is in ``blank_if_null``.
    """
    string_cols = {name: F.col(name).cast("string") for name in columns}
    parts = [
        F.coalesce(text, F.lit("")) if name in blank_if_null else text
        for name, text in string_cols.items()
    ]
    return F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256)


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form without scientific notation: ``12.0`` and ``0.0004``, never ``4.0E-4``."""
    text = number.cast("string")
    shortest = F.format_string("%.16e", F.abs(number))
    for precision in (15, 14):
        rounded = F.format_string(f"%.{precision}e", F.abs(number))
        shortest = F.when(rounded.cast("double") == F.abs(number), rounded).otherwise(
            shortest
        )
    padded_digits = F.regexp_replace(
        shortest, r"(\d)\.(\d+)e.*", f"{_ZEROS}$1$2\\{_ZEROS}"
    )
    point_pos = F.substring_index(shortest, "e", -1).cast("int") + len(_ZEROS) + 2
    positional = F.regexp_extract(
        F.overlay(padded_digits, F.lit("."), point_pos, 0),
        r"^0*(\d+\.\d(?:\d*[1-9])?)",
        1,
    )
    return F.when(
        text.contains("E"), F.concat(F.when(number < 0, "-").otherwise(""), positional)
    ).otherwise(text)


def row_as_json() -> Column:
    """Serialize the entire row as a JSON object, including null fields."""
    return F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
