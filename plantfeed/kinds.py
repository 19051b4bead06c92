"""Plant feed kinds and their curated schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from plantfeed.functions import labels


@dataclass(frozen=True)
class Kind:
    """One kind of plant feed.

    Attributes:
        name: the identifier used in URLs, paths and table names.
        own_columns: the kind-specific columns of the curated table, in order.
        parse_label: derives curated columns from an item's label. A kind without a parser has no
            labels, and its items report a grade instead of a numeric value.
    """

    name: str
    own_columns: tuple[str, ...]
    parse_label: Callable[[Column], dict[str, Column]] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the kind's curated table, in order."""
        return ("id", *self.own_columns, "plant", "snapshot_hour")


_READING_COLUMNS = ("name_eng", "time", "value")

POWER = Kind(
    "pwr",
    (*_READING_COLUMNS, "plant_num", "component", "measure"),
    labels.power_columns,
)
WEATHER = Kind("weather", ("type", *_READING_COLUMNS), labels.weather_columns)
AIR = Kind("air", ("name_eng", "time", "grade"))
RADIATION = Kind("radiorate", (*_READING_COLUMNS, "location"), labels.radiation_columns)
COOLING_WATER = Kind(
    "inoutwater",
    (*_READING_COLUMNS, "location", "parameter"),
    labels.cooling_water_columns,
)
WASTEWATER = Kind("wastewater", (*_READING_COLUMNS, "type"), labels.wastewater_columns)

KINDS = (POWER, WEATHER, AIR, RADIATION, COOLING_WATER, WASTEWATER)
NUMERIC_KINDS = tuple(kind for kind in KINDS if kind.parse_label)
KIND_NAMES = tuple(kind.name for kind in KINDS)

# The single grid supply and demand feed. It has no associated plant and no declared schema.
GRID_KIND = "sukub"

FEED_KEYS = ("kind", "plant")
SENSOR_KEYS = ("kind", "plant", "name_eng")
SNAPSHOT_KEYS = ("kind", "plant", "snapshot_hour")
BATCH_KEYS = ("kind", "snapshot_hour")
