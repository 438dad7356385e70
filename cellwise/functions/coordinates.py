"""Column expressions for coordinate text.

Hotel coordinates arrive as free text.  A text is a usable coordinate when,
ignoring outer white space, it is a plain or exponent decimal with optional
sign and an optional trailing ``d``/``f`` type suffix, its value is finite and
its magnitude is below 2^31.  No range check is applied here ('999' parses);
range checks belong to the operators that need them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a usable coordinate text: sign, digits with an optional point,
# optional exponent, optional d/f suffix, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*$"
EXPONENT_PATTERN = r"[eE]"
COMMA_DECIMAL_PATTERN = r"^\s*[+-]?\d+,\d+\s*$"
NON_FINITE_PATTERN = r"^\s*[+-]?(NaN|Infinity)\s*$"
BLANK_PATTERN = r"^\s*$"

# Magnitude limit: values at or above 2^31 are not coordinates.
MAGNITUDE_LIMIT = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_number(text: Column | str) -> Column:
    """The numeric value of ``text`` when it has the decimal shape, else null.

    Unlike :func:`parse_coordinate` this keeps non-finite and huge values; it
    is the reading used for box filters.  ``try_cast`` never raises, so the
    expression behaves the same with ANSI mode on or off.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_coordinate(text: Column | str) -> Column:
    """Coordinate text to DOUBLE; null when the text is not a usable coordinate."""
    v = readable_number(text)
    return F.when(F.abs(v) < F.lit(MAGNITUDE_LIMIT), v)


def is_missing(text: Column | str) -> Column:
    """True when the coordinate text is null or does not parse."""
    return parse_coordinate(text).isNull()


def coordinate_form(text: Column | str) -> Column:
    """Classify how a coordinate is written, one label per value.

    Labels: null, empty, decimal, exponent, comma_decimal, non_finite,
    too_large, other.
    """
    t = _col(text)
    v = readable_number(t)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(BLANK_PATTERN), F.lit("empty"))
        .when(F.abs(v) < F.lit(MAGNITUDE_LIMIT),
              F.when(t.rlike(EXPONENT_PATTERN), F.lit("exponent")).otherwise(F.lit("decimal")))
        .when(t.rlike(COMMA_DECIMAL_PATTERN), F.lit("comma_decimal"))
        .when(t.rlike(NON_FINITE_PATTERN), F.lit("non_finite"))
        .when(v.isNotNull() & ~F.isnan(v), F.lit("too_large"))
        .otherwise(F.lit("other"))
    )


def in_range(lat: Column | str, lng: Column | str) -> Column:
    """Both axes non-null, not NaN, latitude in [-90, 90], longitude in [-180, 180]."""
    la, lo = _col(lat), _col(lng)
    return (la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
            & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0))


def parse_coordinate_sql(text: str) -> str:
    """The same parse as DuckDB SQL text, for cross-engine checks."""
    trimmed = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    value = (f"TRY_CAST(regexp_replace({trimmed}, '[dDfF]$', '') AS DOUBLE)")
    return (f"(CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN[1:-1]}') "
            f"AND abs({value}) < {MAGNITUDE_LIMIT} THEN {value} END)")


def readable_number_sql(text: str) -> str:
    """DuckDB SQL text for :func:`readable_number`."""
    trimmed = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    value = (f"TRY_CAST(regexp_replace({trimmed}, '[dDfF]$', '') AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN[1:-1]}') THEN {value} END)"
