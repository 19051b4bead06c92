"""Exact statistics that remain distributed on heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.operators.lookup import lookup
from plantfeed.sources.folders import ScratchFolder

VALUES_PER_TASK = 1_000_000

_PIVOTS = 63


def sample_stddev(column: str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 for multiple, all-equal values."""
    is_constant = f"count({column}) > 1 AND min({column}) = max({column})"
    return F.expr(f"if({is_constant}, 0D, stddev_samp({column}))")


def find_large_groups(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``keys`` of the groups that have more than ``max_rows`` rows."""
    return rows.groupBy(*keys).count().filter(f"count > {max_rows}").select(*keys)


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    frequency: str | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the ``median`` and ``value_count`` of non-null ``column`` values, grouped by ``keys``.

    Rows are weighted by ``frequency`` if given. ``rows`` is read twice, so materialize it first.

    Spark's built-in median collects every distinct value of a group in one task, so it is applied
    only once no group has more than ``values_per_task`` rows. Larger groups are reduced iteratively:
    they are split into quantile bands, and each band that does not contain the median is collapsed
    to one weighted row. Each pass preserves the median and keeps about 1/64 of the rows.
    """
    keys = list(keys)
    values = rows.selectExpr(
        *keys, f"{column} AS value", f"bigint({frequency or 1}) AS n"
    ).dropna()
    while not (
        large_groups := find_large_groups(
            values, keys, max(values_per_task, 4 * _PIVOTS)
        )
    ).isEmpty():
        scratch = ScratchFolder(rows.sparkSession)
        large_groups = scratch.stage(large_groups)
        candidates = _narrow_median_candidates(
            lookup(values, large_groups, keys, "left_semi"), keys, scratch
        )
        values = lookup(values, large_groups, keys, "left_anti").unionByName(candidates)
    return values.groupBy(keys).agg(
        F.expr("percentile(value, 0.5, n) AS median"), F.expr("sum(n) AS value_count")
    )


def _narrow_median_candidates(
    values: DataFrame, keys: list[str], scratch: ScratchFolder
) -> DataFrame:
    value_counts = scratch.stage(
        values.groupBy(*keys, "value").agg(F.expr("sum(n) AS n"))
    )
    probabilities = [(i + 1) / (_PIVOTS + 1) for i in range(_PIVOTS)]
    pivots = value_counts.groupBy(keys).agg(
        F.percentile_approx("value", probabilities).alias("pivots")
    )
    # The quantile sketch depends on input order, so stage it to give both uses the same pivots.
    banded = lookup(value_counts, scratch.stage(pivots), keys).selectExpr(
        *value_counts.columns, "size(filter(pivots, pivot -> pivot < value)) AS band"
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    running_count = f"sum(size) OVER ({partition_clause} ORDER BY band)"
    midpoint = f"sum(size) OVER ({partition_clause}) / 2"
    bands = (
        banded.groupBy(*keys, "band")
        .agg(F.expr("sum(n) AS size"), F.expr("min(value) AS stand_in"))
        .selectExpr(
            "*",
            f"{running_count} - size <= {midpoint} AND {midpoint} <= {running_count} AS middle",
        )
    )
    return scratch.stage(
        lookup(banded, bands, [*keys, "band"])
        .groupBy(*keys, F.expr("if(middle, value, stand_in) AS value"))
        .agg(F.expr("sum(n) AS n"))
    )
