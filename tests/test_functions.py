"""Unit tests for the column functions, using hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plantfeed.functions import labels, log_lines, paths, times, values


@pytest.fixture
def apply(spark):
    """Apply a column function and return {input: output}, with multiple columns as a struct."""

    def apply_function(function, inputs, input_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"input {input_type}"
        )
        result = function(F.col("input"))
        result = F.struct(*result.values()) if isinstance(result, dict) else result
        return dict(df.coalesce(1).select("input", result).collect())

    return apply_function


def test_power_labels(apply):
    cases = {
        "가람2호기 발전기 출력": ("2", "발전기", "출력"),
        "신가람1호기 원자로 출력 평균": ("신1", "원자로", "출력"),
        "신가람 발전기": ("신", "발전기", None),
        "가람 3호기 출력": ("", "3호기", "출력"),
        "가람03,4호기": ("03", None, None),
        "가람2호기  출력": ("2", "", "출력"),
        " 신가람1호기 출력": ("", "신가람1호기", "출력"),
        None: (None, None, None),
    }
    assert apply(labels.power_columns, cases) == cases


def test_radiation_labels(apply):
    cases = {
        "ERMS-사택(동)(MS-12)": ("사택(동)",),
        "x ERMS-A(MS-1) B(MS-2) y": ("A(MS-1) B",),
        "ERMS-앞\nERMS-뒤(MS-7)": ("뒤",),
        "ERMS-정문(MS-)": ("",),
        None: (None,),
    }
    assert apply(labels.radiation_columns, cases) == cases


def test_cooling_water_labels(apply):
    cases = {
        "배수구-염분-2": ("배수구", "염분"),
        "취수구 - 수온": ("취수구 ", " 수온"),
        "취수구-": ("취수구", ""),
        "취수구": ("취수구", None),
        None: (None, None),
    }
    assert apply(labels.cooling_water_columns, cases) == cases


def test_wastewater_labels(apply):
    cases = {
        "방류구-T-N(mg/L)": ("T-N",),
        "방류구(1)-pH (avg)": ("pH ",),
        "방류구-pH\r\n": ("pH",),
        "앞-줄\n뒤-COD": ("COD",),
        "방류구-(m3)": ("",),
        "방류구": ("",),
        None: (None,),
    }
    assert apply(labels.wastewater_columns, cases) == cases


def test_parse_number_accepts_only_finite_decimals(apply):
    cases = {" +1.50 ": 1.5, ".5": 0.5, "5.": 5.0, "-2E-1": -0.2}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "9" * 400, "1d", "1,5", "\t1", "", None]
    )
    assert apply(values.parse_number, cases) == cases


@pytest.mark.parametrize("more_formats", [(), ("yyyy/MM/dd HH:mm",)])
def test_parse_time_accepts_only_valid_times_in_given_formats(apply, more_formats):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    cases = {
        "2025-03-09 02:30": dst_gap_time,
        "2025/03/09 02:30": dst_gap_time if more_formats else None,
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    cases |= dict.fromkeys(
        ["2025-02-29 10:00", "2025-03-09 24:00", "2025-3-9 10:00", "-", None]
    )
    formats = (*times.FEED_TIME_FORMATS, *more_formats)
    assert apply(lambda text: times.parse_time(text, formats), cases) == cases


def test_hour_arithmetic_ignores_session_time_zone(apply):
    def derive_columns(time):
        return {
            "hour": times.truncate_to_hour(time),
            "key": times.hour_key(time),
            "seconds": times.seconds_between(
                times.add_hours(time, -3), times.add_hours(time, 3)
            ),
        }

    timestamp = datetime(2025, 3, 9, 2, 30, 1, 500)
    expected = (datetime(2025, 3, 9, 2), "2025-03-09_02", 6 * 3600)
    assert apply(derive_columns, [timestamp], "timestamp_ntz") == {timestamp: expected}


def test_wind_sectors_are_centred_on_north(apply):
    cases = {
        0.0: 0,
        11.24: 0,
        11.25: 1,
        348.74: 15,
        348.75: 0,
        360.0: 0,
        360.5: None,
        -1.0: None,
    }
    assert apply(values.wind_sector, cases, "double") == cases


def test_path_columns_parse_feed_and_valid_hour(apply):
    cases = {
        "raw/air/A1/2025-03-09_02.csv": ("air", "A1", datetime(2025, 3, 9, 2)),
        "raw/sukub/2025-01-01_00.csv": ("sukub", None, datetime(2025, 1, 1)),
        "raw/air/A1/2025-06-31_02.csv": (None, None, None),
        "raw/air/A1/2025-03-09_02.csv\n": (None, None, None),
    }
    assert apply(paths.path_columns, cases) == cases


def test_service_keys_are_redacted_in_any_format(apply):
    # The key is a dummy value.
    texts = [
        "x?serviceKey=s3cr3t&a=1",
        "{'serviceKey': 's3cr3t'}",
        "SERVICEKEY%3Ds3cr3t",
    ]
    redacted = apply(log_lines.without_service_key, texts)
    assert not any("s3cr3t" in text for text in redacted.values())
    assert redacted[texts[0]].endswith("&a=1")
