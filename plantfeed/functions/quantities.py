"""Filters and aggregates for the physical quantities used in the analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantfeed.functions import labels
from plantfeed.kinds import (
    AIR,
    COOLING_WATER,
    POWER,
    RADIATION,
    WASTEWATER,
    WEATHER,
    Kind,
)


@dataclass(frozen=True)
class Quantity:
    """A quantity identified by a feed kind and an optional SQL ``LIKE`` pattern on the label."""

    kind: Kind
    label_like: str | None = None

    def matches(self) -> Column:
        """Return a predicate that selects rows measuring this quantity."""
        return F.expr(self._condition())

    def aggregate(self, function: str, column: str = "value") -> Column:
        """Apply the SQL aggregate ``function`` to ``column``, filtered to this quantity's rows."""
        return F.expr(f"{function}({column}) FILTER (WHERE {self._condition()})")

    def _condition(self) -> str:
        predicate = f"kind = '{self.kind.name}'"
        return (
            f"{predicate} AND label LIKE '{self.label_like}'"
            if self.label_like
            else predicate
        )


REACTOR_OUTPUT = Quantity(POWER, f"%{labels.REACTOR} {labels.OUTPUT}%")
AIR_TEMPERATURE = Quantity(WEATHER, labels.TEMPERATURE)
HUMIDITY = Quantity(WEATHER, labels.HUMIDITY)
WIND_SPEED = Quantity(WEATHER, labels.WIND_SPEED)
WIND_DIRECTION = Quantity(WEATHER, labels.WIND_DIRECTION)
RAINFALL = Quantity(WEATHER, labels.RAINFALL)
STABILITY = Quantity(AIR)
DOSE_RATE = Quantity(RADIATION)
INTAKE_TEMPERATURE = Quantity(
    COOLING_WATER, f"{labels.INTAKE}-{labels.WATER_TEMPERATURE}%"
)
DISCHARGE_TEMPERATURE = Quantity(
    COOLING_WATER, f"{labels.DISCHARGE}-{labels.WATER_TEMPERATURE}%"
)
EFFLUENT_PH = Quantity(WASTEWATER, f"%-{labels.ACIDITY}%")
