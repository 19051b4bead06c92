"""Plan and execute feed requests."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.paths import snapshot_path
from plantfeed.functions.times import time_literal
from plantfeed.jobs import job
from plantfeed.kinds import GRID_KIND, KIND_NAMES
from plantfeed.operators.catalog import listed_feeds
from plantfeed.operators.hours import HourRange, select_hours, floor_to_hour
from plantfeed.operators.numbering import number_rows
from plantfeed.operators.outcomes import deduplicate_responses
from plantfeed.operators.row_work import shuffle_task_count, with_python_columns
from plantfeed.session import run_concurrently
from plantfeed.sources.charsets import decode_response
from plantfeed.sources.folders import (
    ScratchFolder,
    resolve_output_folder,
    save,
    stage,
    create_writer,
)
from plantfeed.sources.http_feeds import REPLAY_CLIENT, FeedClient
from plantfeed.sources.tables import (
    GRID_SOURCE,
    PLANT_SOURCE,
    append_to_table,
    read_responses,
    read_table,
)

# Placeholder endpoints. Each deployment must configure its own.
EXAMPLE_PLANT_URL = "http://plants.feeds.example/live/"
EXAMPLE_GRID_URL = "http://grid.feeds.example/balance"

SERVICE_KEY_VARIABLE = "PLANTFEED_SERVICE_KEY"

_FETCHED_EXPR = "body IS NOT NULL AS fetched"
_LAST_ERROR_EXPR = "if(body IS NULL, try_element_at(errors, -1), NULL) AS error"


@job
def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plant feeds with ordinals for each kind and for each plant within its kind.

    Both ordinals are zero-based. Plants are ordered by ``plant_no``, which matches their row order
    in a curated batch.
    """
    feeds = listed_feeds(read_table(spark, data_dir, "plants"))
    numbered = number_rows(feeds, ["kind"], ["plant_no", "plant"], ScratchFolder(spark))
    kind_ord = F.array_position(F.lit(list(KIND_NAMES)), F.col("kind")).cast("int") - 1
    return numbered.select(
        "kind", "plant", kind_ord.alias("kind_ord"), F.expr("id AS plant_ord")
    )


def plan_requests(
    plants: DataFrame, hours: HourRange, plant_url: str, grid_url: str
) -> DataFrame:
    """Build one request per hour for each catalog feed and for the grid feed.

    A plant feed's URL is ``plant_url`` followed by its kind. The service key is added only at
    request time, so the plan is safe to store and display.
    """
    plant_feeds = listed_feeds(plants).select(
        F.lit(PLANT_SOURCE), "kind", "plant", F.concat(F.lit(plant_url), "kind")
    )
    grid_feed = plants.sparkSession.range(1, numPartitions=1).select(
        *map(F.lit, (GRID_SOURCE, GRID_KIND, None, grid_url))
    )
    return (
        plant_feeds.union(grid_feed)
        .toDF("source", "kind", "plant", "url")
        .repartition(shuffle_task_count(plants), "kind", "plant")
        .withColumn("snapshot_hour", hours.each_hour())
        .withColumn("file_path", snapshot_path())
        .selectExpr(
            "file_path", "source", "kind", "plant AS gen_name", "snapshot_hour", "url"
        )
    )


@job
def request_table(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: HourRange | None = None,
    plant_url: str = EXAMPLE_PLANT_URL,
    grid_url: str = EXAMPLE_GRID_URL,
) -> DataFrame:
    """Plan one request per feed and hour, and flag those that have a recorded response.

    ``hours`` defaults to the range from the first to the last recorded plant response.
    """
    responses = read_responses(spark, data_dir, PLANT_SOURCE, GRID_SOURCE, hours=hours)
    plant_responses = responses.filter(F.col("source") == PLANT_SOURCE)
    hours = hours or HourRange.spanning(plant_responses, "requested_at")
    planned = plan_requests(
        read_table(spark, data_dir, "plants"), hours, plant_url, grid_url
    )
    requested_paths = select_hours(responses, hours, "requested_at").select(
        snapshot_path("requested_at")
    )
    joined = planned.join(
        requested_paths.toDF("made").distinct(), F.expr("file_path = made"), "left"
    )
    return joined.selectExpr(*planned.columns, "made IS NOT NULL AS was_called")


@job
def fetch_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    plant_url: str = EXAMPLE_PLANT_URL,
    client: FeedClient = REPLAY_CLIENT,
) -> DataFrame:
    """Reissue every recorded plant request with retries, and store each response once.

    The default client replays recorded responses, which exercises the retry policy offline. A
    request that exhausts its retries produces a row with an ``error`` and does not fail the job.
    """
    requests = deduplicate_responses(
        read_responses(spark, data_dir, PLANT_SOURCE)
    ).select(
        "response_id",
        "kind",
        F.col("plant").alias("gen_name"),
        F.concat(F.lit(plant_url), "kind").alias("url"),
        F.struct("errors", "http_status", "body").alias("recording"),
    )
    response_columns = ("tries", _FETCHED_EXPR, "http_status", "body", _LAST_ERROR_EXPR)
    responses = client.fetch(requests).selectExpr(
        "response_id", "kind", "gen_name AS plant", *response_columns
    )
    return save(responses, f"{resolve_output_folder(spark, out_dir)}/payloads")


def fetch_and_store_responses(
    requests: DataFrame, client: FeedClient, out_dir: str
) -> DataFrame:
    """Execute ``requests`` and append the results to the two response tables in ``out_dir``.

    ``requests`` is the output of :func:`plan_requests` plus a ``requested_at`` column. Returns the
    status of each request.
    """
    responses = stage(
        client.fetch(requests).selectExpr(
            "*", "xxhash64(file_path, requested_at) AS response_id", "gen_name AS plant"
        )
    )

    def append_responses(source: str) -> None:
        append_to_table(
            responses.filter(F.col("source") == source), out_dir, f"{source}_responses"
        )

    request_columns = ("source", "response_id", "kind", "plant", "requested_at", "url")
    undecodable = responses.filter("undecodable IS NOT NULL")
    run_concurrently(
        requests.sparkSession,
        partial(append_responses, PLANT_SOURCE),
        partial(append_responses, GRID_SOURCE),
        partial(
            _quarantine_responses,
            undecodable.selectExpr(*request_columns, "undecodable AS content"),
            out_dir,
        ),
    )
    return responses.selectExpr(
        *request_columns, "tries", _FETCHED_EXPR, "http_status", _LAST_ERROR_EXPR
    )


@job
def fetch_live_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    plant_url: str,
    grid_url: str,
    out_dir: str,
    now: datetime | None = None,
    headers: Mapping[str, str] | None = None,
    client: FeedClient | None = None,
) -> DataFrame:
    """Fetch all catalog feeds and the grid feed, and record the responses. Schedule this hourly.

    Responses are appended to the response tables in ``out_dir``, which may be on object storage.
    The crawl jobs and streams read from those tables. The clock is read once so that a run never
    spans two hours. The default client reads the service key from ``PLANTFEED_SERVICE_KEY``.
    ``headers`` are sent with every request. Responses are decoded as in :func:`decode_payloads`.
    """
    now = now or datetime.now()
    client = client or FeedClient(service_key=os.environ.get(SERVICE_KEY_VARIABLE))
    client = replace(client, headers={**client.headers, **(headers or {})})
    current_hour = HourRange(floor_to_hour(now), floor_to_hour(now))
    requests = plan_requests(
        read_table(spark, data_dir, "plants"), current_hour, plant_url, grid_url
    )
    return fetch_and_store_responses(
        requests.withColumn("requested_at", time_literal(now)), client, out_dir
    )


def decode_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Decode the ``content`` of each ``response_id`` to text, using its nullable ``http_charset``.

    If decoding fails, ``decoded`` is false and the bytes are appended to ``quarantine/answers``.
    """

    def decode_batch(
        contents: list[bytes], charsets: list[str | None]
    ) -> Iterator[tuple]:
        for content, charset in zip(contents, charsets):
            decoded = decode_response(content, charset)
            yield *decoded, len(content), content if decoded.body is None else None

    input_columns = ["content", "http_charset"]
    output_schema = "charset string, charset_source string, body string, byte_count long, content binary"
    with_content = responses.filter("content IS NOT NULL").select(
        "response_id", *input_columns
    )
    results = stage(
        with_python_columns(
            with_content, decode_batch, input_columns, output_schema, drop=input_columns
        )
    )
    _quarantine_responses(
        results.filter("body IS NULL").select("response_id", "content"), out_dir
    )
    return results.selectExpr(
        "response_id",
        "charset",
        "charset_source",
        "byte_count",
        "isnotnull(body) decoded",
        "body",
    )


def _quarantine_responses(undecodable: DataFrame, out_dir: str) -> None:
    if not undecodable.isEmpty():
        create_writer(undecodable).mode("append").parquet(
            f"{out_dir}/quarantine/answers"
        )


@job
def decode_payloads(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Decode recorded response bytes to text without corrupting Korean characters.

    The charset is taken from the HTTP header, then from the XML declaration. If neither has one,
    it is UTF-8 when the bytes are valid UTF-8 and cp949 otherwise. Responses that are invalid in
    the selected charset are quarantined unchanged.
    """
    responses = read_table(spark, data_dir, "raw_answers")
    return decode_responses(responses, resolve_output_folder(spark, out_dir))
