"""Tests for crawl output in the raw zone and the audit log."""

import pytest

from plantfeed.operators.hours import HourRange
from plantfeed.plans.ingest import crawl, payloads
from plantfeed.plans.quality.failures import parse_crawl_log
from plantfeed.sources.audit_log import AuditLog, parse_log
from plantfeed.sources.partitioned_table import PartitionedTable
from tests.support.awkward import MADE_UP_KEY
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import (
    at,
    read_files_recursively,
    plant,
    response,
    make_snapshot_file,
    write_tables,
    xml,
)

HEADER = ",label,name,time,value\n"


def _read_zone_texts(zone_dir) -> dict[str, str]:
    return {
        path: content.decode("cp949")
        for path, content in read_files_recursively(zone_dir).items()
    }


def _build_snapshot_path(hour: int) -> str:
    return f"raw/pwr/A/2025-03-08_{hour:02}.csv"


def test_snapshots_are_saved_carried_forward_or_rejected(spark, tmp_path):
    responses = [
        response(
            1,
            0.2,
            xml({"label": ' 똠, "방"', "value": "007"}, {"name": "B", "extra": "x"}),
        ),
        response(2, 1.2, "<html>"),
        response(3, 2.2, xml({"label": "🙂"})),
        response(4, 3.2, None),
        response(5, 0.2, xml({"name": "STAB", "value": "D"}), kind="air"),
    ]
    data_dir = write_tables(tmp_path / "in", plant_responses=responses)
    crawl.ingest_plants(spark, data_dir, out_dir=tmp_path)

    first_csv = HEADER + '0," 똠, ""방""",,,007\n1,,B,,\n'
    assert _read_zone_texts(tmp_path / "plant") == {
        _build_snapshot_path(0): first_csv,
        _build_snapshot_path(1): first_csv,
        "raw/air/A/2025-03-08_00.csv": ",name,time,value\n0,STAB,,D\n",
    }
    audit_df = AuditLog(spark, str(tmp_path)).read()
    assert to_sorted_rows(
        audit_df.selectExpr("response_id", "substring_index(message, ':', 1)")
    ) == [
        (2, "Bad XML"),
        (2, "Fallback used"),
        (3, "Not stored"),
        (4, "Fallback failed"),
        (4, "No answer"),
    ]


def test_grid_snapshot_columns_are_inferred_from_payload(spark, tmp_path):
    body = '<r><item seq="1"><stamp>5</stamp></item><item><solar>2</solar><stamp/></item></r>'
    responses = [response(1, 0.5, body), response(2, 1.5, None)]
    data_dir = write_tables(tmp_path / "in", grid_responses=responses)
    crawl.crawl_all_feeds(spark, data_dir, grid_raw_dir=str(tmp_path / "elsewhere"))
    expected = {"raw/sukub/2025-03-08_00.csv": ",seq,stamp,solar\n0,1,5,\n1,,,2\n"}
    assert _read_zone_texts(tmp_path / "elsewhere") == expected


def test_resume_fallback_copies_existing_snapshots_without_overwriting(spark, tmp_path):
    # The undecodable bytes are synthetic test data.
    contents = {0: b"\xff\xff", 3: b"kept", 4: b"replaced", 9: b"untouched"}
    responses = [response(hour, hour, "") for hour in (1, 2, 3)] + [
        response(4, 4, xml({}))
    ]
    existing_files = [
        make_snapshot_file("pwr", "A", hour, content)
        for hour, content in contents.items()
    ]
    data_dir = write_tables(
        tmp_path / "in", plant_responses=responses, snapshot_files=existing_files
    )
    crawl.ingest_resume(spark, data_dir, out_dir=tmp_path)

    expected = contents | {
        1: contents[0],
        2: contents[0],
        4: f"{HEADER}0,,,,\n".encode(),
    }
    assert read_files_recursively(tmp_path / "plant") == {
        _build_snapshot_path(hour): expected[hour] for hour in expected
    }


def test_resume_and_rerun_match_full_crawl(spark, awkward_dir, tmp_path):
    full_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "in pieces 100%"
    crawl.crawl_all_feeds(spark, awkward_dir, out_dir=full_dir)
    for first, last, resume in [(0, 23, True), (24, 99, True), (22, 25, False)]:
        hours = HourRange(at(first), at(last))
        crawl.crawl_all_feeds(
            spark, awkward_dir, out_dir=resumed_dir, hours=hours, resume=resume
        )

    assert read_files_recursively(resumed_dir, "*.csv") == read_files_recursively(
        full_dir, "*.csv"
    )
    logs = (
        AuditLog(spark, str(root)).read().drop("message")
        for root in (resumed_dir, full_dir)
    )
    assert_same_rows(*logs)


def test_write_failure_is_audited_and_does_not_affect_other_feeds(spark, tmp_path):
    responses = [response(n, 0, xml({}), plant=code) for n, code in enumerate("ABC")]
    responses += [response(n, 1, None, plant=code) for n, code in enumerate("ABC", 3)]
    data_dir = write_tables(
        tmp_path / "in",
        plants=[plant(code, 1) for code in "ABC"],
        plant_responses=responses,
        grid_responses=responses[:1],
    )
    for blocked_path in (
        "plant/raw/pwr/B/2025-03-08_01.csv",
        "grid/raw/sukub/2025-03-08_00.csv",
    ):
        (tmp_path / blocked_path / "blocked").mkdir(parents=True)
    (tmp_path / "plant/raw/pwr/A").write_text("a file in place of the feed's folder")

    outcomes_df = crawl.crawl_all_feeds(spark, data_dir, out_dir=tmp_path)
    outcomes_df = outcomes_df.selectExpr(
        "plant", "hour(snapshot_hour)", "outcome", "item_count"
    )
    assert to_sorted_rows(outcomes_df) == [
        ("A", 0, "unsaved", None),
        ("A", 1, "lost", None),
        ("B", 0, "saved", 1),
        ("B", 1, "lost", None),
        ("C", 0, "saved", 1),
        ("C", 1, "carried", 1),
        (None, 0, "unsaved", None),
    ]
    assert len(
        read_files_recursively(tmp_path, "*.csv")
    ) == 3 and not read_files_recursively(tmp_path, "*.tmp")
    failures_df = AuditLog(spark, str(tmp_path)).read().filter("stage = 'Saving to S3'")
    expected = [("A", 0), ("A", 3), ("B", 4), (None, 0)]
    assert to_sorted_rows(failures_df.select("plant", "response_id")) == expected


@pytest.mark.parametrize("table_was_written", [False, True])
def test_retry_after_interrupted_audit_write_creates_no_duplicates(
    spark, tmp_path, monkeypatch, table_was_written
):
    original_append = PartitionedTable.append

    def failing_append(table, df):
        if table_was_written:
            original_append(table, df)
        raise OSError("stopped")

    data_dir = write_tables(tmp_path / "in", plant_responses=[response(1, 0, None)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "append", failing_append)
        crawl.ingest_audit(spark, data_dir, out_dir=tmp_path)
    assert crawl.ingest_audit(spark, data_dir, out_dir=tmp_path).count() == 2
    assert spark.read.text(str(tmp_path / "log")).count() == 2


def test_parsed_text_log_matches_audit_table(spark, awkward_dir, tmp_path):
    audit_df = crawl.ingest_audit(spark, awkward_dir, out_dir=tmp_path)
    lines_df = spark.read.text(str(tmp_path / "log")).selectExpr(
        "0 AS line_id", "value AS line_text"
    )
    exprs = [
        "source",
        "left(string(logged_at), 19)",
        "kind",
        "plant",
        "stage",
        "message",
    ]
    assert_same_rows(parse_log(lines_df).selectExpr(exprs), audit_df.selectExpr(exprs))
    assert all(
        row.message and MADE_UP_KEY not in row.message for row in audit_df.collect()
    )


def test_malformed_log_lines_are_quarantined_once(spark, tmp_path):
    # The log lines, including the malformed ones, are synthetic test data.
    texts = [
        f"grid [{at(0)}] [Requesting data] no answer",
        "",
        "  at frame 3",
        "grid [2025-",
    ]
    lines = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", crawl_log=lines)
    for _ in range(2):
        parse_crawl_log(spark, data_dir, out_dir=tmp_path)
    records_df = spark.read.parquet(str(tmp_path / "log_records"))
    assert to_sorted_rows(records_df.select("line_id", "logged_at", "message")) == [
        (0, at(0), "no answer")
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "log_lines"))
    assert_same_rows(
        quarantined_df, zip([1, 2, 3], texts[1:], ["blank", "continued", "malformed"])
    )


def test_payloads_are_routed_by_outcome(spark, tmp_path):
    bodies = [xml({}), xml(), "<r>", None]
    responses = [
        response(response_id, 0, body) for response_id, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path / "in", plant_responses=responses)
    payloads.route_outcomes(spark, data_dir, out_dir=tmp_path)
    for route, expected in {"save": bodies[:1], "failure": bodies[1:]}.items():
        routed_df = spark.read.parquet(str(tmp_path / "routed" / f"route={route}"))
        assert_same_rows(routed_df.select("body"), zip(expected))


def test_row_tag_and_fields_are_configurable(spark, tmp_path):
    body = '<r><item/><row unit="MW"><v>007</v></row></r>'
    data_dir = write_tables(tmp_path, plant_responses=[response(1, 0, body)])
    items_df = payloads.xml_items(
        spark, data_dir, row_tag="row", fields={"v": "text", "@unit": "unit"}
    )
    assert to_sorted_rows(items_df.select("row_pos", "text", "unit")) == [
        (0, "007", "MW")
    ]


def test_external_entities_are_not_loaded(spark, tmp_path):
    (tmp_path / "secret").write_text("made up for the test")
    doctype = f'<!DOCTYPE r [<!ENTITY x SYSTEM "{(tmp_path / "secret").as_uri()}">]>'
    body = doctype + "<r><item><name>&x;</name></item></r>"
    data_dir = write_tables(tmp_path / "in", plant_responses=[response(1, 0, body)])
    assert payloads.xml_items(spark, data_dir).isEmpty()


def test_items_are_written_with_inferred_schema(spark, tmp_path):
    body = xml(
        {"n": " +7 ", "N": "1e3", "plant": "x", "a.b": None}, {"n": "8", "N": "2"}
    )
    data_dir = write_tables(tmp_path / "in", plant_responses=[response(1, 0, body)])
    payloads.xml_items_inferred(spark, data_dir, out_dir=tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / "items" / "pwr"))
    expected_dtypes = [
        ("N", "double"),
        ("a.b", "string"),
        ("n_", "bigint"),
        ("plant_", "string"),
    ]
    assert stored_df.dtypes[4:] == expected_dtypes
    assert [row[4:] for row in to_sorted_rows(stored_df)] == [
        (1000.0, None, 7, "x"),
        (2.0, None, 8, None),
    ]


def test_wide_schema_is_fully_profiled_and_stored_as_maps(spark, tmp_path):
    wide_item = {f"f{i}": str(i) for i in range(10_001)}
    responses = [
        response(1, 0, xml(wide_item | {"note": "x"}, {})),
        response(2, 0, xml({"value": "D"}), kind="air"),
    ]
    data_dir = write_tables(tmp_path / "in", plant_responses=responses)
    assert (
        payloads.xml_items_inferred(spark, data_dir, out_dir=tmp_path).count() == 10_003
    )
    full_row, empty_row = (
        spark.read.parquet(str(tmp_path / "items" / "pwr")).orderBy("row_pos").collect()
    )
    assert full_row.whole_numbers == {
        name: int(text) for name, text in wide_item.items()
    }
    assert (full_row.texts, empty_row.texts) == ({"note": "x"}, {})
    assert spark.read.parquet(str(tmp_path / "items" / "air")).first().value == "D"


def test_namespaced_element_does_not_match_declared_field(spark, tmp_path):
    body = '<r xmlns:q="urn:x"><item><value>1</value><q:value>9</q:value></item></r>'
    data_dir = write_tables(tmp_path, plant_responses=[response(1, 0, body)])
    assert payloads.xml_items(spark, data_dir).first().value_text == "1"
