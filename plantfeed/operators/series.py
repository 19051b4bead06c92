"""Operators over time series of any length.

A series has ``keys``, a ``time`` in whole seconds that is unique per key, and a ``value``. A window
partitioned by the keys alone would sort a sensor's whole history in one task, so each operator also
partitions by time slice, which bounds the partition size, and then handles the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantfeed.functions.times import SECONDS_PER_HOUR, epoch_seconds, seconds_between

_SLICE_SECONDS = 7 * 24 * SECONDS_PER_HOUR


def _slice(seconds_expr: str, slice_seconds: int) -> str:
    return f"floor(({seconds_expr}) / {slice_seconds})"


def with_previous_reading(
    series: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``previous_time``, ``previous_value`` and ``gap_seconds`` from the previous reading.

    They are null unless that reading is at most ``max_gap`` earlier. Readings within ``max_gap`` of
    the end of their slice are replicated into the next slice, so a single shuffle is enough.
    """
    max_gap_seconds = int(max_gap.total_seconds())
    slice_seconds = max(_SLICE_SECONDS, 2 * max_gap_seconds)
    base_slice = _slice("_second", slice_seconds)
    last_slice = _slice(f"_second + {max_gap_seconds}", slice_seconds)
    slice_window = f"OVER (PARTITION BY {', '.join(keys)}, _slice ORDER BY _second)"
    lag_exprs = {
        "previous_time": f"lag(time) {slice_window}",
        "previous_value": f"lag(value) {slice_window}",
        "gap_seconds": f"_second - lag(_second) {slice_window}",
    }
    masked_exprs = (
        f"if(gap_seconds <= {max_gap_seconds}, {name}, NULL) AS {name}"
        for name in lag_exprs
    )
    return (
        series.withColumn("_second", epoch_seconds("time"))
        .selectExpr("*", f"explode(sequence({base_slice}, {last_slice})) AS _slice")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in lag_exprs.items()))
        .filter(f"_slice = {base_slice}")
        .selectExpr(*series.columns, *masked_exprs)
    )


def with_trailing_mean(
    series: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_mean`` of the readings in ``[time - lookback, time)``.

    Spark recomputes a sliding frame for every row, which is quadratic in a dense series. With
    slices of length ``lookback``, a reading's window is a prefix of its own slice plus a suffix of
    the previous slice, so two running sums cover it. Nothing is subtracted, so a very large value
    cannot cause precision loss after it has left the window.
    """
    slice_seconds = int(lookback.total_seconds())
    # Replicate each reading into the next slice, at the last second whose window still includes it.
    replicate_expr = (
        f"stack(2, _at, false, _at + {slice_seconds}, true) AS (_second, _lent)"
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}, _slice"
    frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_current_slice = f"(if(_lent, NULL, value)) OVER ({partition_clause} ORDER BY _second {frame_clause})"
    over_previous_slice = f"(if(_lent, value, NULL)) OVER ({partition_clause} ORDER BY _second DESC, _lent DESC {frame_clause})"
    return (
        series.withColumn("_at", epoch_seconds("time"))
        .selectExpr(*series.columns, replicate_expr)
        .selectExpr("*", f"{_slice('_second', slice_seconds)} AS _slice")
        .selectExpr(
            "*",
            f"count{over_current_slice} + count{over_previous_slice} AS trailing_count",
            f"coalesce(sum{over_current_slice}, 0) + coalesce(sum{over_previous_slice}, 0) AS _total",
        )
        .filter("NOT _lent")
        .selectExpr(
            *series.columns,
            "trailing_count",
            "try_divide(_total, trailing_count) AS trailing_mean",
        )
    )


def find_runs(
    series: DataFrame,
    keys: Sequence[str],
    state: Column,
    *,
    max_gap: timedelta | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive readings with the same non-null ``state``.

    A gap longer than ``max_gap`` ends a run. ``series`` also needs the ``day`` of its time. The
    result has ``keys``, ``state``, ``start_time``, ``end_time``, ``length``, ``min_value``,
    ``max_value``, and ``value_before`` and ``time_after`` from the adjacent readings.

    Runs are detected per day. Only a day's first and last segments can belong to a multi-day run,
    so at most two rows per key and day are shuffled to the task that merges them.
    """
    segments = _daily_run_segments(series.withColumn("state", state), keys, max_gap)
    run_filter = f"state IS NOT NULL AND length >= {min_length}"
    segments = segments.filter(f"opens_day OR closes_day OR ({run_filter})").selectExpr(
        "*", "if(opens_day OR closes_day, NULL, day) AS inner_day"
    )
    segment_window = Window.partitionBy(*keys, "inner_day").orderBy("start_time")
    is_continuation = F.col("opens_day") & _continues_run(
        segment_window, "end_time", "start_time", max_gap
    )
    return (
        segments.withColumns(
            {
                "starts_run": ~is_continuation,
                "value_before": F.coalesce(
                    "value_before", F.lag("last_value").over(segment_window)
                ),
                "time_after": F.coalesce(
                    "time_after", F.lead("start_time").over(segment_window)
                ),
            }
        )
        .withColumn("run", F.count_if("starts_run").over(segment_window))
        .groupBy(*keys, "inner_day", "run", "state")
        .agg(
            F.expr("min(start_time) AS start_time"),
            F.expr("max(end_time) AS end_time"),
            F.expr("sum(length) AS length"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            F.expr("min_by(value_before, start_time) AS value_before"),
            F.expr("max_by(time_after, start_time) AS time_after"),
        )
        .filter(run_filter)
        .drop("inner_day", "run")
    )


def _daily_run_segments(
    series: DataFrame, keys: Sequence[str], max_gap: timedelta | None
) -> DataFrame:
    day_window = Window.partitionBy(*keys, "day").orderBy("time")
    return (
        series.withColumns(
            {
                "starts_piece": ~_continues_run(day_window, "time", "time", max_gap),
                "value_before": F.lag("value").over(day_window),
                "time_after": F.lead("time").over(day_window),
            }
        )
        .withColumn("piece", F.count_if("starts_piece").over(day_window))
        .groupBy(*keys, "day", "piece", "state")
        .agg(
            F.expr("min(time) AS start_time"),
            F.expr("max(time) AS end_time"),
            F.expr("count(*) AS length"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("max_by(value, time) AS last_value"),
            F.expr("min_by(value_before, time) AS value_before"),
            F.expr("max_by(time_after, time) AS time_after"),
        )
        .selectExpr(
            "*", "value_before IS NULL AS opens_day", "time_after IS NULL AS closes_day"
        )
    )


def _continues_run(
    window: WindowSpec, end_column: str, start_column: str, max_gap: timedelta | None
) -> Column:
    same_state = F.lag("state").over(window).eqNullSafe(F.col("state"))
    if max_gap is None:
        return same_state
    gap = seconds_between(F.lag(end_column).over(window), start_column)
    return same_state & (gap <= int(max_gap.total_seconds()))


def asof_join(
    query_times: DataFrame, series: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Return the ``latest_time`` and ``latest_value`` of ``series`` as of each of ``query_times``.

    ``query_times`` needs ``keys`` and ``time``. Rows with no reading in ``[time - tolerance, time]``
    are dropped. The inputs are unioned and sorted instead of joined, so the work stays linear
    however dense both are. Readings near the end of their slice are replicated into the next slice.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    slice_seconds = max(_SLICE_SECONDS, 2 * tolerance_seconds)
    base_slice = _slice("_second", slice_seconds)
    last_slice = _slice(
        f"_second + nvl2(reading, {tolerance_seconds}, 0)", slice_seconds
    )
    slice_window = f"PARTITION BY {', '.join(keys)}, _slice ORDER BY _second"
    return (
        series.selectExpr(*keys, "time", "struct(time, value) AS reading")
        .unionByName(query_times.select(*keys, "time"), allowMissingColumns=True)
        .withColumn("_second", epoch_seconds("time"))
        .selectExpr("*", f"explode(sequence({base_slice}, {last_slice})) AS _slice")
        .selectExpr("*", f"last(reading, true) OVER ({slice_window}) AS latest")
        .filter(
            f"reading IS NULL AND latest.time >= time - INTERVAL {tolerance_seconds} SECOND"
        )
        .selectExpr(
            *keys, "time", "latest.time AS latest_time", "latest.value AS latest_value"
        )
    )


def cumulative_excess(
    series: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute a one-sided CUSUM: start at 0 and apply ``max(0, score + step)`` for each reading.

    ``series`` needs ``step`` and ``day``. Returns per key the ``peak_score``, the ``final_score``
    and the ``alarm_time`` at which the score first exceeded ``threshold``.

    Each day maps its initial score ``x`` to ``max(own, x + total)``, where ``own`` is its score
    starting from 0 and ``total`` is the sum of its steps. Days are aggregated independently and
    then folded in order. Nothing is subtracted, so a very large negative step cannot cause
    precision loss in later steps. Only the running maxima of a day's total can trigger an alarm
    that the day would not have triggered starting from 0.
    """
    running_window = f"OVER (PARTITION BY {', '.join(keys)}, day ORDER BY time ROWS UNBOUNDED PRECEDING)"
    is_alarm_candidate = f"total > 0 AND total <= {threshold}D AND total = highest"

    def fold_scores(
        fields: str, final_expr: str, peak_expr: str, alarm_expr: str
    ) -> Column:
        return F.expr(f"""
            aggregate(
                sort_array(collect_list(struct({fields}))),
                struct(0D AS peak_score, 0D AS final_score, NULL::TIMESTAMP_NTZ AS alarm_time),
                (x, piece) -> struct(
                    greatest(x.peak_score, {peak_expr}) AS peak_score,
                    {final_expr} AS final_score,
                    coalesce(x.alarm_time, {alarm_expr}) AS alarm_time))""")

    next_score = "greatest(0D, x.final_score + piece.step)"
    daily_alarm = f"if({next_score} > {threshold}D, piece.time, NULL)"
    daily_cusum = fold_scores(
        "time, step",
        final_expr=next_score,
        peak_expr=next_score,
        alarm_expr=daily_alarm,
    )
    exceedances = (
        f"filter(piece.highs, high -> x.final_score + high.total > {threshold}D)"
    )
    overall_cusum = fold_scores(
        "day, own, total, highest, highs",
        final_expr="greatest(piece.own.final_score, x.final_score + piece.total)",
        peak_expr="greatest(piece.own.peak_score, x.final_score + piece.highest)",
        alarm_expr=f"least(piece.own.alarm_time, array_min({exceedances}).time)",
    )
    return (
        series.selectExpr(
            *keys, "day", "time", "step", f"sum(step) {running_window} AS total"
        )
        .withColumn("highest", F.expr(f"max(total) {running_window}"))
        .groupBy(*keys, "day")
        .agg(
            daily_cusum.alias("own"),
            F.expr("max_by(total, time) AS total"),
            F.expr("max(total) AS highest"),
            F.expr(
                f"collect_list(struct(time, total)) FILTER (WHERE {is_alarm_candidate}) AS highs"
            ),
        )
        .groupBy(*keys)
        .agg(overall_cusum.alias("whole"))
        .select(*keys, "whole.*")
    )
