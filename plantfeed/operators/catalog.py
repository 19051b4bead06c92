"""Feed catalog lookups based on the ``plants`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.kinds import FEED_KEYS, KINDS, Kind
from plantfeed.operators.lookup import lookup


def listed_feeds(plants: DataFrame, kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Return one row of ``kind``, ``plant`` and ``plant_no`` per feed of the given ``kinds``."""
    listed_kinds = F.array_intersect("kinds", F.lit([kind.name for kind in kinds]))
    return plants.select(F.explode(listed_kinds).alias("kind"), "plant", "plant_no")


def filter_listed_feeds(
    df: DataFrame, plants: DataFrame, kinds: Sequence[Kind] = KINDS
) -> DataFrame:
    """Filter ``df`` to the feeds returned by :func:`listed_feeds`."""
    return lookup(df, listed_feeds(plants, kinds), FEED_KEYS, "left_semi")
