"""Parsers for the Korean sensor labels.

Parsing is case-sensitive and does not trim whitespace. A null label yields nulls, a missing word
yields null, and an unmatched pattern yields an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords used in feed labels.
NEW_UNIT = "신"
GENERATOR = "발전기"
REACTOR = "원자로"
OUTPUT = "출력"
TEMPERATURE = "온도"
HUMIDITY = "습도"
WIND_SPEED = "풍속"
WIND_DIRECTION = "풍향"
RAINFALL = "강우량"
INTAKE = "취수구"
DISCHARGE = "배수구"
WATER_TEMPERATURE = "수온"
FLOW = "유량"
ACIDITY = "pH"

# Patterns that extract the unit number, monitor location and wastewater quantity from a label.
_UNIT_NUMBER_PATTERN = r"\A[^ 0-9]*+([0-9]+)"
_MONITOR_LOCATION_PATTERN = r"ERMS-(.*)\(MS-[0-9]+\)"
_WASTEWATER_QUANTITY_PATTERN = r"-(.*?)(?:\(|$)"


def power_columns(label: Column) -> dict[str, Column]:
    """Extract the unit, component and measure from the first three words of a label.

    ``신가람1호기 원자로 출력`` yields ``신1`` (the site's new unit 1), ``원자로`` and ``출력``.
    """
    words = F.split(label, " ", 4)
    unit_prefix = F.when(label.startswith(NEW_UNIT), NEW_UNIT).otherwise("")
    return {
        "plant_num": F.concat(
            unit_prefix, F.regexp_extract(label, _UNIT_NUMBER_PATTERN, 1)
        ),
        "component": F.get(words, 1),
        "measure": F.get(words, 2),
    }


def weather_columns(label: Column) -> dict[str, Column]:
    """Use the whole weather label as the measurement type."""
    return {"type": label}


def radiation_columns(label: Column) -> dict[str, Column]:
    """The monitor's location: ``ERMS-정문(MS-1)`` gives ``정문``."""
    return {"location": F.regexp_extract(label, _MONITOR_LOCATION_PATTERN, 1)}


def cooling_water_columns(label: Column) -> dict[str, Column]:
    """Extract the location and parameter: ``취수구-수온`` yields ``취수구`` and ``수온``."""
    parts = F.split(label, "-", 3)
    return {"location": F.get(parts, 0), "parameter": F.get(parts, 1)}


def wastewater_columns(label: Column) -> dict[str, Column]:
    """The measured quantity: ``방류구-T-N(mg/L)`` gives ``T-N``."""
    return {"type": F.regexp_extract(label, _WASTEWATER_QUANTITY_PATTERN, 1)}
