"""Parse and classify measured values: numbers, stability grades and wind."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# Fast path: nearly all values are short decimals, which cannot overflow and need only one cast.
_UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"

# Atmospheric stability grades, from very unstable to very stable.
GRADES = "ABCDEFG"

WIND_SECTORS = 16
# Lower bounds, in m/s, of the wind speed classes above calm.
WIND_SPEED_THRESHOLDS = (0.5, 2, 4, 6, 8)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces.

    Returns null for ``NaN``, ``Infinity``, ``1d`` and hexadecimal, which a plain cast would accept.
    """
    number = text.try_cast("double")
    is_finite = text.rlike(_UNSIGNED_DECIMAL_PATTERN) | (
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf)
    )
    return F.when(is_finite, number)


def is_integer_string(text: Column) -> Column:
    """Check whether ``text`` is an integer of at most 18 digits, which always fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def grade_rank(text: Column) -> Column:
    """Map grades ``A``-``G`` to 1-7. Other text, even padded or lowercase grades, yields null."""
    return F.when(text.isin(*GRADES), F.ascii(text) - (ord(GRADES[0]) - 1))


def grade_letter(rank: Column) -> Column:
    """Map a rank to its grade letter, the inverse of :func:`grade_rank`."""
    return F.substr(F.lit(GRADES), rank.cast("int"), F.lit(1))


def wind_sector(degrees: Column) -> Column:
    """Return the compass sector, or null if ``degrees`` is outside 0 to 360.

    Sectors are numbered clockwise, with sector 0 centred on north.
    """
    width = 360 / WIND_SECTORS
    sector = F.floor((degrees + width / 2) / width) % WIND_SECTORS
    return F.when(degrees.between(0, 360), sector.cast("int"))


def wind_speed_class(speed: Column) -> Column:
    """Classify ``speed`` by the number of :data:`WIND_SPEED_THRESHOLDS` it meets or exceeds."""
    return sum((speed >= threshold).cast("int") for threshold in WIND_SPEED_THRESHOLDS)
