"""Row-by-row Python reference implementations of the XML and cp949 jobs, which SQL cannot express.

Each public function is named after its job, takes the data directory and returns the expected rows.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from itertools import count, pairwise
from statistics import mean
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from plantfeed.definitions import with_shared_terms
from plantfeed.kinds import KIND_NAMES
from tests.support.compare import to_sorted_rows, run_sql
from tests.support.tables import load_rows

HOUR = timedelta(hours=1)
_CHILD_TAGS = ("label", "name", "time", "value")
_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


def _group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _parse_time(text: str | None, *formats: str) -> datetime | None:
    for fmt in formats or ("%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            if (time := datetime.strptime(text or "", fmt)).strftime(fmt) == text:
                return time
        except ValueError:
            continue
    return None


def _parse_number(text: str | None) -> float | None:
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def _is_encodable(text: str) -> bool:
    return text.encode("cp949", "ignore").decode("cp949") == text


def _get_leading_text(element: minidom.Element) -> str | None:
    text = ""
    for node in element.childNodes:
        if isinstance(node, minidom.Element):
            break
        if isinstance(node, minidom.Text):
            text += node.data
    return text or None


def _extract_child_fields(
    item: minidom.Element, any_namespace: bool
) -> dict[str, str | None]:
    elements = (node for node in item.childNodes if isinstance(node, minidom.Element))
    selected = (
        element for element in elements if any_namespace or not element.namespaceURI
    )
    return {element.localName: _get_leading_text(element) for element in selected}


def _call(row: dict, source: str) -> SimpleNamespace:
    call = SimpleNamespace(**{"kind": "sukub", "plant": None, **row}, source=source)
    call.feed = (call.kind, call.plant)
    call.hour = call.requested_at.replace(minute=0, second=0, microsecond=0)
    try:
        root = minidom.parseString(call.body or "").documentElement
        items = [
            item for item in root.getElementsByTagName("item") if not item.namespaceURI
        ]
        call.status = "ok" if items else "empty"
    except ExpatError:
        items, call.status = [], "fetch_error" if call.body is None else "malformed"
    call.children = [_extract_child_fields(item, source == "grid") for item in items]
    call.fields = [
        {name: text or None for name, text in item.attributes.items()}
        | _extract_child_fields(item, True)
        for item in items
    ]
    call.ok = call.status == "ok"
    texts = (text or "" for item in call.fields for text in item.values())
    call.good = call.ok and all(map(_is_encodable, texts))
    return call


def _load_calls(data_dir: str, *sources: str) -> list[SimpleNamespace]:
    """Load and parse responses, deduplicated by ID within each source and sorted oldest first."""
    calls = []
    for source in sources:
        rows = {
            row["response_id"]: row
            for row in load_rows(data_dir, f"{source}_responses")
        }
        calls += [_call(row, source) for row in rows.values()]
    return sorted(calls, key=lambda call: (call.requested_at, call.response_id))


def _group_by_feed_hour(calls: Iterable[SimpleNamespace]) -> dict:
    return _group_by(calls, lambda call: (call.kind, call.plant, call.hour))


def _simulate_crawl(
    calls: list[SimpleNamespace], existing_keys: Iterable[tuple] = ()
) -> Iterator[tuple]:
    """Simulate an hourly crawl, yielding the key, outcome and snapshot (if any) per feed and hour."""
    raw_zone = {
        key: SimpleNamespace(hour=key[2], children=None) for key in existing_keys
    }
    for key, hour_calls in _group_by_feed_hour(calls).items():
        prev_key = (*key[:2], key[2] - HOUR)
        if valid_calls := [call for call in hour_calls if call.good]:
            raw_zone[key], outcome = valid_calls[-1], "saved"
        elif all(call.ok for call in hour_calls):
            outcome = "refused"
        elif key in raw_zone:
            outcome = "kept"
        elif prev_key in raw_zone and key[0] != "sukub":
            raw_zone[key], outcome = raw_zone[prev_key], "carried"
        else:
            outcome = "lost"
        yield key, outcome, raw_zone.get(key)


def _resolve_snapshots(calls: list[SimpleNamespace]) -> list[tuple]:
    return [(key, call) for key, _, call in _simulate_crawl(calls) if call]


def _build_snapshot_path(kind: str, plant: str | None, hour: datetime) -> str:
    return "/".join(filter(None, ["raw", kind, plant, f"{hour:%Y-%m-%d_%H}.csv"]))


def _load_plant_numbers(data_dir: str) -> dict:
    plants = load_rows(data_dir, "plants")
    return {
        (kind, row["plant"]): row["plant_no"] for row in plants for kind in row["kinds"]
    }


def _curate_rows(data_dir: str, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Filter rows to catalog feeds, number them per kind and hour, and parse times and values.

    Each input row is (kind, plant, hour, position, tag, time text, value text, *extra fields).
    """
    plant_numbers = _load_plant_numbers(data_dir)
    matched_rows = [row for row in rows if row[:2] in plant_numbers]
    matched_rows.sort(key=lambda row: (plant_numbers[row[:2]], *row[1:4]))
    for batch in _group_by(matched_rows, lambda row: (row[0], row[2])).values():
        for row_number, (
            kind,
            plant,
            hour,
            _,
            tag,
            time,
            value,
            *extra_fields,
        ) in enumerate(batch):
            value_and_grade = (
                (None, value) if kind == "air" else (_parse_number(value), None)
            )
            yield kind, hour, row_number, plant, tag, _parse_time(
                time
            ), *value_and_grade, *extra_fields


def _files(data_dir: str) -> Iterator[SimpleNamespace]:
    for row in sorted(
        load_rows(data_dir, "snapshot_files"), key=lambda row: row["file_path"]
    ):
        match = re.fullmatch(r"raw/(\w+)/([A-Za-z0-9]+)/(.*)\.csv", row["file_path"])
        if (
            match
            and match[1] in KIND_NAMES
            and (hour := _parse_time(match[3], "%Y-%m-%d_%H"))
        ):
            text = row["content"].decode("cp949", "replace")
            has_decode_error = "\N{REPLACEMENT CHARACTER}" in text
            text = "" if has_decode_error else text
            yield SimpleNamespace(
                key=(match[1], match[2], hour),
                size=len(row["content"]),
                bad=has_decode_error,
                text=text,
                records=_parse_csv_records(text)[1:],
            )


def _parse_csv_records(text: str) -> list[list[str]]:
    records, record = [], []
    for field in _CSV_FIELD_PATTERN.finditer(text):
        record.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        if field[3] != ",":
            if len(record) > 1 or field[2] != "":
                records.append(record)
            record = []
    return records


def _load_grid_items(data_dir: str) -> Iterator[tuple]:
    for call in _load_calls(data_dir, "grid"):
        for item in call.children:
            if time := _parse_time(item.get("stamp"), "%Y%m%d%H%M%S"):
                yield time, _parse_number(item.get("supply")), _parse_number(
                    item.get("demand")
                ), call.hour


def route_outcomes(data_dir: str) -> Iterator[tuple]:
    for call in _load_calls(data_dir, "plant", "grid"):
        yield call.source, call.response_id, *call.feed, call.hour, call.status, len(
            call.children
        )


def xml_items(data_dir: str) -> Iterator[tuple]:
    for call in _load_calls(data_dir, "plant"):
        for position, item in enumerate(call.children):
            yield call.response_id, position, call.kind, call.plant, *map(
                item.get, _CHILD_TAGS
            )


def xml_items_inferred(data_dir: str) -> Iterator[tuple]:
    occurrences = [
        ((call.kind, name), text, call.requested_at)
        for call in _load_calls(data_dir, "plant", "grid")
        for item in call.fields
        for name, text in item.items()
    ]
    for key, group in _group_by(occurrences, lambda occurrence: occurrence[0]).items():
        non_empty = [text for _, text, _ in group if text]
        numeric = [text for text in non_empty if _parse_number(text) is not None]
        digits = [text.strip(" +-") for text in numeric]
        fits_bigint = all(text.isdigit() and len(text) <= 18 for text in digits)
        inferred_type = (
            "string"
            if not non_empty or non_empty != numeric
            else "bigint" if fits_bigint else "double"
        )
        yield *key, inferred_type, len(group), len(non_empty), len(numeric), group[0][
            2
        ], group[-1][2]


def fetch_payloads(data_dir: str) -> Iterator[tuple]:
    for call in _load_calls(data_dir, "plant"):
        result = (10, False, None, None)
        if call.body is not None and len(call.errors) < 10:
            result = (len(call.errors) + 1, True, call.http_status, call.body)
        yield call.response_id, *call.feed, *result


def ingest_plants(data_dir: str) -> Iterator[tuple]:
    for key, call in _resolve_snapshots(_load_calls(data_dir, "plant")):
        for position, item in enumerate(call.children):
            yield *key, position, *map(
                item.get, _CHILD_TAGS
            ), call.hour, call.hour != key[2]


def stream_ingest_plants(data_dir: str) -> Iterator[tuple]:
    for key, call in _resolve_snapshots(_load_calls(data_dir, "plant")):
        yield *key, call.response_id, call.hour, len(call.children), call.hour != key[2]


def ingest_grid(data_dir: str) -> Iterator[tuple]:
    for _, call in _resolve_snapshots(_load_calls(data_dir, "grid")):
        for position, item in enumerate(call.fields):
            yield from ((call.hour, position, *field) for field in item.items())


def crawl_all_feeds(data_dir: str) -> Iterator[tuple]:
    feeds = {*_load_plant_numbers(data_dir), ("sukub", None)}
    for key, outcome, call in _simulate_crawl(_load_calls(data_dir, "plant", "grid")):
        if key[:2] in feeds:
            yield _build_snapshot_path(
                *key
            ), *key, outcome, call and call.hour, call and len(call.children)


def ingest_resume(data_dir: str) -> Iterator[tuple]:
    existing_keys = [file.key for file in _files(data_dir)]
    for key, outcome, call in _simulate_crawl(
        _load_calls(data_dir, "plant"), existing_keys
    ):
        if outcome != "refused":
            yield *key, outcome, call and call.hour, call is not None and call.children is None


def ingest_audit(data_dir: str) -> Iterator[tuple]:
    for call in _load_calls(data_dir, "plant", "grid"):
        if call.ok:
            cause = "unencodable"
            stages = [] if call.good else ["Saving to S3"]
        else:
            cause, stages = call.status, ["Requesting data"]
            stages += ["Copying data"] if call.plant else []
        feed = f" [Kind: {call.kind} GenName: {call.plant}]" if call.plant else ""
        for stage in stages:
            log_prefix = (
                f"{call.source} [{call.requested_at:%Y-%m-%d %H:%M:%S}]{feed} [{stage}]"
            )
            record = (call.source, call.response_id, stage, call.requested_at)
            yield *record, call.plant and call.kind, call.plant, cause, log_prefix


def crawl_to_curated(data_dir: str) -> Iterator[tuple]:
    return _curate_rows(
        data_dir, ((*row[:4], *row[5:8], row[9]) for row in ingest_plants(data_dir))
    )


def raw_scan(data_dir: str) -> Iterator[tuple]:
    for file in _files(data_dir):
        for row_number, record in enumerate(file.records):
            fields = [record[0], "", *record[1:]] if file.key[0] == "air" else record
            column_values = (text or None for text in (fields + [""] * 5)[:5])
            yield *file.key, row_number, *column_values, len(fields) != 5


def load_raw_tables(data_dir: str) -> Iterator[tuple]:
    for batch_key, rows in _group_by(
        curate_all_kinds(data_dir), lambda row: row[:2]
    ).items():
        yield *batch_key, len({row[3] for row in rows}), len(rows)


def curate_all_kinds(data_dir: str) -> Iterator[tuple]:
    return _curate_rows(data_dir, ((*row[:4], *row[6:9]) for row in raw_scan(data_dir)))


def compact_snapshot_files(data_dir: str) -> Iterator[tuple]:
    daily_files = _group_by(
        _files(data_dir), lambda file: (file.key[0], file.key[2].date())
    )
    for key, files in daily_files.items():
        total_bytes = sum(file.size for file in files)
        row_counts = [len(file.records) for file in files if not file.bad]
        yield *key, len(files), total_bytes, len(files) - len(
            row_counts
        ), row_counts.count(0), sum(row_counts)


def header_drift(data_dir: str) -> Iterator[tuple]:
    texts = (
        (file.key, file.text.replace("\r\n", "\n").strip("\n"))
        for file in _files(data_dir)
    )
    headers = ((key, text.split("\n")[0]) for key, text in texts if text)
    for (prev_key, prev_header), (key, header) in pairwise(headers):
        if key[:2] == prev_key[:2] and header != prev_header:
            old_columns = sorted(prev_header.split(","))
            new_columns = sorted(header.split(","))
            if len(old_columns) == len(new_columns):
                change = "reordered" if old_columns == new_columns else "renamed"
            else:
                change = "wider" if len(new_columns) > len(old_columns) else "narrower"
            yield *key, prev_key[2], header, prev_header, change


def raw_write(data_dir: str) -> Iterator[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    columns = ("row_pos", "label", "name_eng", "time_text", "value_text")
    raw_rows = load_rows(data_dir, "raw_radiorate")
    for key, rows in _group_by(
        raw_rows, lambda row: (row["plant"], row["snapshot_hour"])
    ).items():
        records = {
            row["row_pos"]: ",".join(format_csv_field(row[name]) for name in columns)
            for row in rows
        }
        text = "\n".join(
            [",label,name,time,value", *map(records.get, sorted(records)), ""]
        )
        size = len(text.encode("cp949")) if _is_encodable(text) else None
        yield _build_snapshot_path("radiorate", *key), len(
            records
        ), text, size, size is not None


def curate_grid(data_dir: str) -> Iterator[tuple]:
    for time, supply, demand, hour in {
        item[0]: item for item in _load_grid_items(data_dir)
    }.values():
        reserve_ratio = (
            (supply - demand) / demand if demand and supply is not None else None
        )
        yield time, supply, demand, reserve_ratio, hour


def fleet_output_vs_demand(data_dir: str) -> Iterator[tuple]:
    demand_by_time = {
        time: demand
        for time, _, demand, _ in _load_grid_items(data_dir)
        if demand is not None
    }
    times_by_hour = _group_by(
        demand_by_time, lambda time: time.replace(minute=0, second=0)
    )
    fleet_query = """
        SELECT hour, count(*), sum(latest) FROM (
            SELECT date_trunc('hour', time) AS hour, arg_max(output, time) AS latest
            FROM unit_outputs GROUP BY plant, plant_num, hour
        ) GROUP BY hour"""
    for hour, unit_count, output in to_sorted_rows(
        run_sql(with_shared_terms(fleet_query), data_dir)
    ):
        demand = (
            mean(map(demand_by_time.get, times_by_hour[hour]))
            if hour in times_by_hour
            else None
        )
        yield hour, unit_count, output, demand, output / demand if demand else None


def feed_availability_daily(data_dir: str) -> Iterator[tuple]:
    daily_calls = _group_by(
        _load_calls(data_dir, "plant"), lambda call: (*call.feed, call.hour.date())
    )
    for key, calls in daily_calls.items():
        polled_hours = len({call.hour for call in calls})
        up_hours = len({call.hour for call in calls if call.ok})
        failure_count = sum(not call.ok for call in calls)
        error_count = sum(len(call.errors) for call in calls)
        yield *key, len(
            calls
        ), failure_count, error_count, polled_hours, up_hours, up_hours / polled_hours


def feed_outages(data_dir: str) -> Iterator[tuple]:
    for feed, calls in _group_by(
        _load_calls(data_dir, "plant"), lambda call: call.feed
    ).items():
        up_hours = {call.hour for call in calls if call.ok}
        down_hours = {call.hour for call in calls} - up_hours
        for start in (hour for hour in down_hours if hour - HOUR not in down_hours):
            end = start
            while end + HOUR in down_hours:
                end += HOUR
            call_count = sum(start <= call.hour <= end for call in calls)
            duration_hours = (end - start) // HOUR + 1
            yield *feed, start, end, duration_hours, call_count, start - HOUR in up_hours, end + HOUR in up_hours


def stream_feed_health(data_dir: str) -> Iterator[tuple]:
    for feed, calls in _group_by(
        _load_calls(data_dir, "plant"), lambda call: call.feed
    ).items():
        last_ok_at, failure_streak = None, 0
        for call in calls:
            last_ok_at, failure_streak = (
                (call.requested_at, 0) if call.ok else (last_ok_at, failure_streak + 1)
            )
        state = (
            "up"
            if failure_streak == 0
            else "failing" if failure_streak <= 2 else "down"
        )
        yield *feed, len(calls), calls[
            -1
        ].requested_at, last_ok_at, failure_streak, state


def ingest_store_failures(
    data_dir: str, get_failure_count: Callable = lambda _id: 0
) -> Iterator[tuple]:
    raw_zone = {}
    for key, hour_calls in _group_by_feed_hour(
        _load_calls(data_dir, "plant", "grid")
    ).items():
        if valid_calls := [call for call in hour_calls if call.good]:
            action, call = "save", valid_calls[-1]
        elif key[1] and not all(call.ok for call in hour_calls):
            action, call = "copy", raw_zone.get((*key[:2], key[2] - HOUR))
        else:
            continue
        failure_count = get_failure_count(max(call.response_id for call in hour_calls))
        if call and failure_count < 10:
            raw_zone[key] = call
            yield _build_snapshot_path(
                *key
            ), action, True, failure_count + 1, call.hour, len(call.children)
        else:
            yield _build_snapshot_path(*key), action, False, None, None, None


def replace_rerun_snapshots(data_dir: str) -> Iterator[tuple]:
    rows = [
        (
            kind,
            row["plant"],
            row["snapshot_hour"],
            row["row_pos"],
            *_get_text_fields(row),
            None,
        )
        for kind in KIND_NAMES
        for row in load_rows(data_dir, f"raw_{kind}")
    ]
    snapshots = _group_by(rows, lambda row: row[:3])
    reruns = load_rows(data_dir, "snapshot_reruns")
    for rerun in sorted(
        reruns, key=lambda rerun: (rerun["stored_at"], rerun["rerun_id"])
    ):
        key = (rerun["kind"], rerun["plant"], rerun["snapshot_hour"])
        items = enumerate(rerun["items"])
        snapshots[key] = [
            (*key, position, *_get_text_fields(item or {}), rerun["rerun_id"])
            for position, item in items
        ]
    return _curate_rows(data_dir, (row for rows in snapshots.values() for row in rows))


def _get_text_fields(row: dict) -> tuple:
    return (
        row.get("name_eng"),
        row.get("time_text"),
        row.get("value_text", row.get("grade")),
    )


def revise_feed_catalog(data_dir: str) -> Iterator[tuple]:
    catalog_feeds = {
        feed for feed in _load_plant_numbers(data_dir) if feed[0] in KIND_NAMES
    }
    plant_numbers = {
        row["plant"]: row["plant_no"] for row in load_rows(data_dir, "plants")
    }
    calls_by_feed = _group_by(_load_calls(data_dir, "plant"), lambda call: call.feed)
    position_counters = defaultdict(count)
    for feed in sorted(
        {*catalog_feeds, *calls_by_feed},
        key=lambda feed: (plant_numbers.get(feed[1], math.inf), feed),
    ):
        statuses = [call.status for call in calls_by_feed.get(feed, [])]
        ok_count = statuses.count("ok")
        empty_count = statuses.count("empty")
        should_include = bool(ok_count or (feed in catalog_feeds and not empty_count))
        action = [["ignore", "add"], ["drop", "keep"]][feed in catalog_feeds][
            should_include
        ]
        position = next(position_counters[feed[0]]) if should_include else None
        yield *feed, feed in catalog_feeds, len(
            statuses
        ), ok_count, empty_count, action, position
