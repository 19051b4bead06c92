"""Tests for feed request retries, key redaction and response storage. No network is used."""

import io
import urllib.error
import urllib.parse
import urllib.request
from email import message_from_string

from plantfeed import cli
from plantfeed.plans.ingest.calls import (
    decode_payloads,
    fetch_live_feeds,
    fetch_payloads,
)
from plantfeed.plans.ingest.crawl import crawl_all_feeds, ingest_plants
from plantfeed.sources.http_feeds import RequestAttempt, FeedClient, http_get
from tests.support.awkward import MADE_UP_KEY
from tests.support.compare import to_sorted_rows
from tests.support.tables import at, load_rows, plant, write_tables, xml

# Dummy key containing characters that require URL encoding.
SERVICE_KEY = "made+up/key=="


def test_request_is_retried_up_to_ten_attempts(spark):
    def flaky_transport(attempt):
        if attempt.try_no <= attempt.request["failures"]:
            raise TimeoutError("no answer")
        return 500, f"{attempt.headers['Accept']} for {attempt.params['genName']}"

    requests_df = spark.sql(
        "SELECT explode(array(0, 9, 10)) AS failures, 'A' AS gen_name"
    )
    client = FeedClient(flaky_transport, headers={"Accept": "xml"}, backoff_seconds=0)
    responses_df = client.fetch(requests_df).selectExpr(
        "failures", "tries", "size(errors)", "body"
    )
    assert sorted(to_sorted_rows(responses_df)) == [
        (0, 1, 0, "xml for A"),
        (9, 10, 9, "xml for A"),
        (10, 10, 10, None),
    ]


def test_replayed_errors_redact_service_key(spark, awkward_dir):
    for row in fetch_payloads(spark, awkward_dir).collect():
        assert row.fetched == (row.error is None)
        assert row.fetched or (row.error and MADE_UP_KEY not in row.error)


def test_http_error_body_is_returned_and_decoded_with_declared_charset(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.full_url, timeout) == (
            "http://feeds.example/air?genName=A+1",
            5,
        )
        headers = message_from_string("Content-Type: text/html; charset=euc-kr")
        body = io.BytesIO("점검 중".encode("euc-kr"))
        raise urllib.error.HTTPError(request.full_url, 503, "busy", headers, body)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    attempt = RequestAttempt(
        {"url": "http://feeds.example/air"}, {"genName": "A 1"}, {}, 5, 1
    )
    assert http_get(attempt) == (503, "점검 중")


def test_hourly_fetches_are_ingested_without_storing_service_key(spark, tmp_path):
    key = SERVICE_KEY
    body = xml({"name": "S1", "value": "1"})

    def make_client(failing_urls):
        def transport(attempt):
            assert attempt.params["serviceKey"] == key
            if attempt.request["url"] in failing_urls:
                raise ConnectionError(
                    f"{key} and {urllib.parse.quote_plus(key)} were refused"
                )
            return 200, body

        return FeedClient(transport, key, backoff_seconds=0)

    data_dir = write_tables(tmp_path, plants=[plant("A", 1, ["pwr", "air"])])
    fetch_kwargs = {"plant_url": "plants/", "grid_url": "grid", "out_dir": data_dir}
    for hour, failing_urls in enumerate([[], ["plants/air", "grid"]]):
        fetch_live_feeds(
            spark,
            data_dir,
            now=at(hour, 5),
            client=make_client(failing_urls),
            **fetch_kwargs,
        )

    outcomes_df = crawl_all_feeds(spark, data_dir).filter("hour(snapshot_hour) = 1")
    expected = [("air", "carried"), ("pwr", "saved"), ("sukub", "lost")]
    assert to_sorted_rows(outcomes_df.select("kind", "outcome")) == expected
    stored_text = repr(
        load_rows(data_dir, "plant_responses") + load_rows(data_dir, "grid_responses")
    )
    assert "were refused" in stored_text
    assert "made" not in stored_text + repr(make_client([]))


def test_redacting_echoed_key_preserves_response_items(spark, tmp_path):
    body = f'<r key="{SERVICE_KEY}"><echo>{SERVICE_KEY}</echo><item><name>S1</name></item></r>'
    client = FeedClient(
        lambda attempt: (200, body.replace("S1", attempt.headers["User-Agent"])),
        SERVICE_KEY,
    )
    data_dir = write_tables(tmp_path, plants=[plant("A", 1, ["pwr"])])
    command = f"fetch_live_feeds {data_dir} --plant-url p/ --grid-url g --out-dir {data_dir}".split()
    headers_arg = "Accept=text/xml,*/*;q=0.8,User-Agent=made up (a, b)"
    headers = (
        cli.build_parser().parse_args([*command, "--headers", headers_arg]).headers
    )
    assert headers["Accept"] == "text/xml,*/*;q=0.8"
    fetch_kwargs = {"plant_url": "p/", "grid_url": "g", "out_dir": data_dir}
    fetch_live_feeds(spark, data_dir, client=client, headers=headers, **fetch_kwargs)
    assert to_sorted_rows(ingest_plants(spark, data_dir).select("name_eng")) == [
        ("made up (a, b)",)
    ]
    assert SERVICE_KEY not in repr(load_rows(data_dir, "plant_responses"))


def test_live_fetch_decodes_korean_and_quarantines_undecodable_responses(
    spark, tmp_path
):
    body = '<?xml version="1.0" encoding="EUC-KR"?>' + xml({"label": "똠"})
    (tmp_path / "pwr?genName=A").write_bytes(body.encode("cp949"))
    # Simulate a corrupt response with undecodable bytes.
    (tmp_path / "grid").write_bytes(b"\xff\xff")
    data_dir = write_tables(tmp_path / "in", plants=[plant("A", 1, ["pwr"])])
    urls = {
        "plant_url": f"{tmp_path.as_uri()}/",
        "grid_url": (tmp_path / "grid").as_uri(),
    }
    result_df = fetch_live_feeds(
        spark, data_dir, out_dir=data_dir, client=FeedClient(max_tries=1), **urls
    )
    assert to_sorted_rows(result_df.select("kind", "fetched")) == [
        ("pwr", True),
        ("sukub", False),
    ]
    assert load_rows(data_dir, "plant_responses")[0]["body"] == body
    assert (
        spark.read.parquet(f"{data_dir}/quarantine/answers").first().content
        == b"\xff\xff"
    )


def test_charset_precedence_is_header_then_declaration_then_detection(spark, tmp_path):
    body = "<?xml version='1.0' encoding='euc-kr'?>똠"
    cases = [
        (body.encode(), "UTF-8", ("UTF-8", "header", body)),
        (body.encode("cp949"), None, ("cp949", "declaration", body)),
        (f" {body}".encode(), None, ("UTF-8", "guess", f" {body}")),
        ("똠".encode("cp949"), None, ("cp949", "guess", "똠")),
        ("똠".encode("cp949"), "utf8", ("UTF-8", "header", None)),
        (b"", None, ("UTF-8", "guess", "")),
        (b"x", "made-up", ("made-up", "header", None)),
    ]
    rows = [
        {"response_id": response_id, "content": content, "http_charset": charset}
        for response_id, (content, charset, _) in enumerate(cases)
    ]
    decoded_df = decode_payloads(
        spark, write_tables(tmp_path, raw_answers=rows), out_dir=tmp_path
    )
    actual = to_sorted_rows(
        decoded_df.select("response_id", "charset", "charset_source", "body")
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]
    assert spark.read.parquet(f"{tmp_path}/quarantine/answers").count() == 2
