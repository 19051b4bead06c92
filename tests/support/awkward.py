"""Generate a small random plant dataset with a high proportion of edge cases.

All data is synthetic, including the malformed text and the service key.
"""

from __future__ import annotations

import csv
import io
from datetime import timedelta
from itertools import count, product
from random import Random

from plantfeed.kinds import KIND_NAMES
from tests.support.tables import (
    at,
    plant,
    make_raw_row,
    response,
    make_snapshot_file,
    xml,
)

MADE_UP_KEY = "MADE-UP-KEY"

_PLANTS = ("A1", "b2", "C3", "Unlisted")
_RAW_HOURS = [hour for hour in range(12, 52) if hour != 40]

# Typical sensor labels and their candidate values, by feed kind.
_SENSORS = {
    "pwr": [
        ("가람1호기 발전기 출력", [0, 0, -3.5, 950.5, 700.25, 300]),
        ("가람1호기 발전기 출력 평균", [0, 0, -1, 949]),
        ("신가람01호기 발전기 출력", [0, 1200, 1100.1]),
        ("가람1호기 원자로 출력", [0, 55.5, 80, 99.9]),
    ],
    "weather": [
        ("온도", [-0.0, 0, 3.5, 12.25, 18]),
        ("습도", [40, 55, 99.5]),
        ("풍속", [-1, 0, 0.5, 2, 7.9, 8, 400]),
        ("풍향", [-5, 0, 11.25, 180, 348.75, 360, 361]),
        ("강우량", [0, 0, 1.5, 8]),
    ],
    "air": [(None, list("ABCDDDEFG")), (None, ["A", "D", "d", " D", "AB", "H"])],
    "radiorate": [
        ("ERMS-정문(MS-1)", [0.1013, 0.1107, 0.0989, 0.1211] * 6 + [0.31, 0.97, 5.3]),
        ("ERMS-사택(동)(MS-12)", [0.125] * 12 + [0.131]),
        ("ERMS-똠방(MS-3)", [0.0811, 0.0923, 0.1709, 0.2903]),
        ("ERMS-후문(MS-4)", [0.1]),
    ],
    "inoutwater": [
        ("취수구-수온", [10, 11.3, 12.1]),
        ("배수구-수온", [9, 17.4, 19.2]),
        ("배수구-수온-2", [18, 20.6]),
        ("취수구-염분", [31, 33]),
    ],
    "wastewater": [
        ("방류구-유량(m3)", [0, -2, 35, 60.5]),
        ("방류구-pH", [4, 5.5, 5.9, 6, 8.5, 9, 9.6]),
        ("방류구-T-N(mg/L)", [0, 3.2, 4]),
        ("방류구(1)-SS(mg/L)", [-1, 2, 7.5]),
    ],
}
_EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "-",
    "신",
    '"따옴표", 쉼표',
    "역\\빗금",
    "🙂",
    "신가람 발전기 출력",
    "가람2호기  출력",
    " 가람1호기 발전기 출력",
    "가람３호기 발전기 출력",
    "가람03,4호기",
    "ERMS-(MS-1)",
    "ERMS-정문(MS-)",
    "x ERMS-A(MS-1) B(MS-2) y",
    "ERMS-앞\nERMS-뒤(MS-7)",
    "ERMS-가\u2028나(MS-5)",
    "취수구 - 수온",
    "취수구-",
    "-수온",
    "방류구-(m3)",
    "방류구-pH (평균)",
    "방류구-pH\n",
    "방류구-COD\r\n",
    "앞-줄\n뒤-pH",
    "방류구-유량\x85",
    "방류구-SS\n\n",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "-",
    "2025-02-30 10:00",
    "2025-03-09 24:00",
    "2025-03-09 10:00:60",
    "2025/03/09 10:00",
    " 2025-03-09 10:00",
    "2025-03-09 10:00\n",
    "2025-03-09T10:00",
    "2025-3-9 10:00",
    "２０２５-03-09 10:00",
    "0000-01-01 00:00",
    "1582-10-10 00:00",
    "9999-12-31 23:59:59",
    "1969-12-31 23:30",
    "1970-01-01 00:30",
    "2000-01-01 00:00",
    "2025-03-09 02:30",
]
_EDGE_CASE_VALUES = [
    None,
    "",
    "-",
    "NaN",
    "Infinity",
    "1e999",
    "1e-999",
    "<0.01",
    "1,5",
    "1d",
    "0x1p3",
    "\t1",
    "1\n",
    "１",
    ".",
    " 1.5 ",
    "+001.50",
    ".5",
    "5.",
    "-0",
    "1.3E-1",
]
_EDGE_CASE_BODIES = [
    None,
    None,
    "",
    "service unavailable",
    "<html><head><meta></head></html>",
    "<r/><r/>",
    "<r><item><name>A</name></item><item><na",
    "<r><item/><note>A & B</note></r>",
    "<r>&nbsp;<item/></r>",
    "<r><items/></r>",
    "<item><name>root</name></item>",
    "<r><Item/><itemCount>0</itemCount></r>",
    '<r xmlns="urn:x"><item/></r>',
    "<r><!-- <item/> --><![CDATA[<item/>]]></r>",
    "<r><item/></r>",
    '<r xmlns:q="urn:x"><item><value>1</value><q:value>9</q:value></item></r>',
    "<r><item><label>🙂</label></item></r>",
    "<r><item><label>&#x1F642;</label></item></r>",
    "<r><note>🙂</note><a><item><value>1</value><name>N</name><value>2</value></item></a></r>",
    '<r><item name="attr" value="1" seq=""><value>0<!-- c -->7<unit>m</unit>9</value></item></r>',
    "<r><item><name>outer</name><item><Name>1234567890123456789</Name></item></item></r>",
    '<?xml version="1.0" encoding="EUC-KR"?><r><item><label>가</label></item></r>',
    "<r>\n <item>\n  <label> <![CDATA[<똠>]]>&amp;</label></item></r>",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    raw_by_kind = {kind: _make_raw_rows(rng, kind) for kind in KIND_NAMES}
    plants = [
        plant("b2", 7, [*KIND_NAMES, "pwr"]),
        plant("C3", 7, ["radiorate", "pwr", None, "other", "inoutwater"]),
        plant("A1", 30),
        plant("Silent", 2, ["air", "weather"]),
        plant("Nothing", 1, []),
    ]
    return {
        "plants": plants,
        "plant_responses": _make_plant_responses(rng, raw_by_kind),
        "grid_responses": _make_grid_responses(rng),
        "snapshot_files": _make_snapshot_files(rng, raw_by_kind),
        "crawl_log": _make_log_lines(rng),
        "snapshot_reruns": _make_reruns(rng, raw_by_kind),
        "generating_units": [
            {
                "entry_id": entry_id,
                "plant": plant_code,
                "plant_num": "1",
                "rated_mw": rated_mw,
            }
            for entry_id, plant_code, rated_mw in zip(
                count(), _PLANTS * 2, [900, 950, 0, 980, 1000, None]
            )
        ],
        **{f"raw_{kind}": rows for kind, rows in raw_by_kind.items()},
    }


def _maybe_inject_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_item(
    rng: Random, hour: int, sensor_id: int, label: str | None, values: list
) -> dict:
    time = at(hour, rng.choice([0, 0, 0, 10, 30, 30, 59.75, 60, -60, -90, -180, 300]))
    value = _maybe_inject_edge_case(
        rng, str(rng.choice(values)), _EDGE_CASE_VALUES, 0.06
    )
    return {
        "label": _maybe_inject_edge_case(rng, label, _EDGE_CASE_LABELS),
        "name_eng": _maybe_inject_edge_case(
            rng, f"S{sensor_id}", [None, "", f"s{sensor_id}", f"S{sensor_id} "], 0.06
        ),
        "time_text": _maybe_inject_edge_case(
            rng, str(time).removesuffix(":00"), _EDGE_CASE_TIMES
        ),
        "value_text": value,
        "grade": value,
    }


def _make_raw_rows(rng: Random, kind: str) -> list[dict]:
    rows, items = [], []
    sensors = list(enumerate(_SENSORS[kind]))
    for plant_code, hour in product(_PLANTS, _RAW_HOURS):
        if rng.random() < 0.85:
            repeat_counts = rng.choices([0, 1, 2], [1, 5, 1], k=len(sensors))
            sampled_sensors = [
                sensor
                for sensor, repeats in zip(sensors, repeat_counts)
                for _ in range(repeats)
            ]
            items = [
                _make_item(rng, hour, sensor_id, *sensor)
                for sensor_id, sensor in sampled_sensors
            ]
        if rng.random() < 0.9:
            landed_at = at(
                hour, _maybe_inject_edge_case(rng, 20, [59.99, 60, 1500], 0.2)
            )
            for position, item in enumerate(items):
                rows.append(
                    make_raw_row(
                        plant_code, hour, position, landed_at=landed_at, **item
                    )
                )
    return _with_duplicates(rng, rows)


def _make_calls(
    rng: Random, id_counter: count, hour: int, default_body: str, **feed: str
) -> list[dict]:
    calls = []
    for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
        body = _maybe_inject_edge_case(rng, default_body, _EDGE_CASE_BODIES, 0.55)
        failed_attempts = _maybe_inject_edge_case(
            rng, 10 if body is None else 0, [0, 1, 9, 10], 0.2
        )
        errors = [
            f"reset:\nhttp://gw.example/x?serviceKey={MADE_UP_KEY}&genName=A"
        ] * failed_attempts
        requested_at = at(hour, rng.choice([0, 20, 20, 59])) + timedelta(seconds=0.75)
        response_id = next(id_counter) * 7919 % 100_003
        calls.append(
            response(
                response_id,
                hour,
                body,
                requested_at=requested_at,
                errors=errors,
                **feed,
            )
        )
    return calls


def _make_plant_responses(
    rng: Random, raw_by_kind: dict[str, list[dict]]
) -> list[dict]:
    rows, id_counter = [], count()
    for kind, plant_code, hour in product(KIND_NAMES, _PLANTS, range(20, 30)):
        body = xml(
            *(
                _to_payload_item(row, kind)
                for row in rng.sample(raw_by_kind[kind], rng.randint(1, 4))
            )
        )
        rows += _make_calls(rng, id_counter, hour, body, kind=kind, plant=plant_code)
    return _with_duplicates(rng, rows)


def _to_payload_item(row: dict, kind: str) -> dict:
    item = {
        "name": row["name_eng"],
        "time": row["time_text"],
        "value": row["value_text"],
    }
    return item if kind == "air" else {"label": row["label"], **item}


def _make_grid_responses(rng: Random) -> list[dict]:
    invalid_timestamps = [
        None,
        "202503091000",
        "20250230100000",
        "20250309240000",
        " 20250309100000",
    ]
    rows, id_counter = [], count()
    for hour in range(12, 52):
        items = [
            {
                "stamp": _maybe_inject_edge_case(
                    rng, f"{at(hour, minutes):%Y%m%d%H%M%S}", invalid_timestamps
                ),
                "supply": _maybe_inject_edge_case(
                    rng, str(rng.randint(80_000, 90_000)), ["0", "-"]
                ),
                "demand": _maybe_inject_edge_case(
                    rng, f"{rng.uniform(5e4, 7e4):.1f}", ["0", "-", None], 0.2
                ),
                **({"solar": " +12 "} if hour > 30 else {}),
            }
            for minutes in (-30, 0, 0, 30)
        ]
        rows += _make_calls(rng, id_counter, hour, xml(*items))
    return _with_duplicates(rng, rows)


def _make_csv_content(rng: Random, items: list[dict]) -> bytes:
    header = ["", *items[0]]
    drifted_headers = [
        header[:-1],
        [*header, "quality"],
        header[::-1],
        [*header[:-1], "값"],
    ]
    records = [[]] * rng.choice([0, 0, 0, 1]) + [
        _maybe_inject_edge_case(rng, header, drifted_headers, 0.3)
    ]
    for position, item in enumerate(items[: rng.choice([0, 2, 4, 4])]):
        record = [_maybe_inject_edge_case(rng, position, ["", "x", 99]), *item.values()]
        malformed_records = [record[:2], [*record, "more"], [], [""], [" "]]
        records.append(_maybe_inject_edge_case(rng, record, malformed_records, 0.3))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
    content = buffer.getvalue().encode("cp949", "ignore")
    return _maybe_inject_edge_case(rng, content, [b"", content + b"\xff\xff"])


def _make_snapshot_files(rng: Random, raw_by_kind: dict[str, list[dict]]) -> list[dict]:
    files = []
    for kind, plant_code, hour in product(
        KIND_NAMES, _PLANTS, (21, 22, 23, 24, 26, 27)
    ):
        items = [
            _to_payload_item(row, kind) for row in rng.sample(raw_by_kind[kind], 4)
        ]
        files.append(
            make_snapshot_file(kind, plant_code, hour, _make_csv_content(rng, items))
        )
    edge_case_paths = [
        "raw/sukub/2025-01-01_00.csv",
        "raw/sukub/2024-12-31_23.csv",
        "raw/sukub/A1/2025-01-01_00.csv",
        "raw/pwr/A1/2025-02-30_01.csv",
        "raw/pwr/A1/2025-03-08_24.csv",
        "raw/pwr/2025-03-08_21.csv",
        "raw/PWR/A1/2025-03-08_19.csv",
        "raw/pwr/A-1/2025-03-08_21.csv",
        "raw/pwr/A1/2025-03-08_21.csv.tmp",
        "backup/raw/pwr/A1/2025-03-08_21.csv",
    ]
    sampled_files = rng.sample(files, len(files) * 4 // 5)
    return sampled_files + [files[0] | {"file_path": path} for path in edge_case_paths]


def _make_log_lines(rng: Random) -> list[dict]:
    messages = [
        "No items: nothing",
        "Bad XML: at 3: open",
        "",
        " no colon",
        "No answer: http:// gw1.example",
        *(
            f"No answer: http://gw{n}.example/live http://other.example"
            for n in (1, 1, 2)
        ),
        "No answer: http://gw2.example",
    ]
    lines = []
    for _ in range(170):
        time = at(rng.randint(10, 54), rng.choice([0, 30, 30, 59.5]))
        kind = rng.choice(["pwr", "pwr", "air", "other"])
        feed = f"[Kind: {kind} GenName: {rng.choice(_PLANTS)}]"
        failure = f"[Requesting data] {rng.choice(messages)}"
        line = f"plant [{time}] {feed} {failure}"
        edge_cases = [
            f"grid [{time}] {failure}",
            f"plant [{time}] [Copying data] reused, again\nand again",
            f"plant [{time}] [Saving to S3] {feed} {failure}",
            f"plant [2025-02-30 10:00:00] {feed} {failure}",
            "",
            f" {line}",
            line[: rng.randint(1, 70)],
            line.lower(),
            line.replace("] [", "]  ["),
            f"plant [{time}] {feed} [Requesting data]",
        ]
        lines += [_maybe_inject_edge_case(rng, line, edge_cases, 0.35)] * rng.choice(
            [1, 1, 1, 2]
        )
    return [
        {"line_id": line_id, "line_text": line} for line_id, line in enumerate(lines)
    ]


def _make_reruns(rng: Random, raw_by_kind: dict[str, list[dict]]) -> list[dict]:
    rows = []
    for rerun_id in rng.sample(range(1000), 150):
        kind = rng.choice(KIND_NAMES)
        rows.append(
            {
                "rerun_id": rerun_id,
                "kind": kind,
                "plant": rng.choice([*_PLANTS, "Silent"]),
                "snapshot_hour": at(rng.choice([11, 23, 24, 39, 40, 41, 80])),
                "stored_at": at(rng.choice([20, 90, 90, 95])),
                "items": rng.sample([*raw_by_kind[kind][:9], None], rng.randint(0, 3)),
            }
        )
    return _with_duplicates(rng, rows)
