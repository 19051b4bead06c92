"""Sigma clipping: iterative outlier removal until convergence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.operators.lookup import lookup
from plantfeed.operators.row_work import bounded_tasks, with_python_columns
from plantfeed.operators.statistics import (
    VALUES_PER_TASK,
    find_large_groups,
    sample_stddev,
)
from plantfeed.session import overriding
from plantfeed.sources.folders import ScratchFolder

_RESULT_SCHEMA = (
    "value_count bigint, kept_count bigint, passes int, mean double, stddev double"
)
# Well above the rounding error of a mean or standard deviation, regardless of summation order.
_TIE_TOLERANCE = 1e-9
# Each row holds an entire group, so Spark's per-batch row limit does not bound the size in bytes.
_BYTES_PER_BATCH = 1 << 20


def sigma_clip(
    rows: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute sigma-clipped statistics of ``value``, grouped by ``keys``.

    Each pass permanently removes values more than ``sigmas`` sample standard deviations from the
    mean of the remaining values. The result has ``value_count``, ``kept_count``, the number of
    ``passes`` that removed outliers, and the ``mean`` and ``stddev`` of the retained values. Values
    on the threshold are retained, with a relative tolerance of 1e-9.

    Group sizes are computed first. A group of at most ``values_per_task`` values is clipped in a
    single task. Larger groups are never collected: each pass runs as a distributed aggregation.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation can remove every value"
        )
    keys = list(keys)
    sigmas = sigmas * (1 + _TIE_TOLERANCE)
    scratch = ScratchFolder(rows.sparkSession)
    with bounded_tasks(rows):
        values_df = scratch.stage(rows.select(*keys, "value"))
    large_groups_df = find_large_groups(values_df, keys, values_per_task)
    if large_groups_df.isEmpty():
        return _clip_within_tasks(values_df, keys, sigmas, scratch)
    small_stats_df = _clip_within_tasks(
        lookup(values_df, large_groups_df, keys, "left_anti"), keys, sigmas, scratch
    )
    return small_stats_df.unionByName(
        _clip_across_tasks(values_df, large_groups_df, sigmas, scratch)
    )


def _clip_within_tasks(
    values_df: DataFrame, keys: list[str], sigmas: float, scratch: ScratchFolder
) -> DataFrame:
    def clip_group(group: list[float]) -> tuple:
        inliers, passes = np.sort(group), 0
        while inliers[0] != inliers[-1]:
            mean, stddev = inliers.mean(), inliers.std(ddof=1)
            is_outlier = (inliers < mean - sigmas * stddev) | (
                inliers > mean + sigmas * stddev
            )
            if not is_outlier.any():
                return len(group), len(inliers), passes, mean, stddev
            inliers, passes = inliers[~is_outlier], passes + 1
        return len(group), len(inliers), passes, inliers[0], 0.0

    groups_df = values_df.groupBy(keys).agg(F.expr("collect_list(value) AS values"))
    clipped_df = with_python_columns(
        groups_df,
        lambda batch: map(clip_group, batch),
        ["values"],
        _RESULT_SCHEMA,
        drop=["values"],
    )
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with bounded_tasks(values_df), overriding(
        values_df.sparkSession, config_key, _BYTES_PER_BATCH
    ):
        return scratch.stage(clipped_df)


def _clip_across_tasks(
    values_df: DataFrame, groups_df: DataFrame, sigmas: float, scratch: ScratchFolder
) -> DataFrame:
    """Clip large groups. Inliers always form an interval, so only bounds carry between passes."""
    keys = groups_df.columns
    values_df = scratch.stage(lookup(values_df, groups_df, keys, "left_semi"))
    bounds_df = groups_df.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high", "0L AS value_count"
    )
    converged_dfs = []
    while not bounds_df.isEmpty():
        stats_df = scratch.stage(
            lookup(values_df, bounds_df, keys)
            .filter("value >= low AND value <= high")
            .groupBy(keys)
            .agg(
                F.expr("greatest(max(value_count), count(*)) AS value_count"),
                F.expr("count(*) AS kept_count"),
                F.lit(len(converged_dfs)).alias("passes"),
                F.expr("avg(value) AS mean"),
                F.coalesce(sample_stddev("value"), F.lit(0.0)).alias("stddev"),
                F.expr("min(value) AS smallest"),
                F.expr("max(value) AS largest"),
            )
            .selectExpr(
                "*",
                f"greatest(smallest, mean - {sigmas}D * stddev) AS low",
                f"least(largest, mean + {sigmas}D * stddev) AS high",
            )
        )
        is_converged = (
            "smallest = largest OR isnan(low) OR (low = smallest AND high = largest)"
        )
        converged_dfs.append(
            stats_df.filter(is_converged).drop("smallest", "largest", "low", "high")
        )
        bounds_df = stats_df.filter(f"NOT ({is_converged})").select(
            *keys, "low", "high", "value_count"
        )
    return reduce(DataFrame.unionByName, converged_dfs)
