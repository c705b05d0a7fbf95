import json
from datetime import UTC, datetime
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import quote

import pytest

from cyclefloor import Inputs, plans
from cyclefloor.errors import InputError
from cyclefloor.operators.payloads import validate_responses
from cyclefloor.plans.ingestion.downloads import LANDING_SCHEMA, close_download_run
from cyclefloor.sources import service as client
from cyclefloor.sources.service import Response, SeriesService
from cyclefloor.sources.stored import StoredTable, list_commits
from tests.awkward import make_edge_case_tables
from tests.support import assert_matches_reference, assert_same_rows, read_stored

# Dummy credential for tests.
ACCESS_KEY = "not-a-real-key"
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def make_response_body(*values):
    """Build a JSON response body with monthly observations starting in January 2020."""
    observations = [
        {"date": f"2020-{i + 1:02d}-01", "value": value}
        for i, value in enumerate(values)
    ]
    return json.dumps(
        {"note": "résumé", "observations": observations}, indent=1, ensure_ascii=False
    )


def test_download_report_matches_reference(spark, awkward_dir, out_dir):
    payloads = sorted(
        make_edge_case_tables()["series_payloads"], key=lambda row: (row[2], row[0])
    )
    responses = {
        f"{quote(series_id, safe='')}?{ACCESS_KEY}": Response(status, body)
        for _, series_id, _, status, body in payloads
    }
    service = SeriesService(
        "{series_id}?{access_key}",
        ACCESS_KEY,
        attempts=1,
        transport=lambda url, _: responses.get(url),
    )
    report_df = plans.fetch_series_payloads(
        spark, awkward_dir, out_dir, service=service, series_per_commit=10
    )
    assert_matches_reference(report_df, "fetch_series_payloads", awkward_dir)
    assert len(list_commits(spark, f"{out_dir}/series_payloads")) > 1


def test_restart_skips_successfully_downloaded_series(spark, tables, tmp_path, out_dir):
    data_dir = tables(series_manifest=[("a", "first"), ("b", "second"), ("c", "third")])
    service = SeriesService(tmp_path.as_uri() + "/{series_id}.json")

    def fetch_outcomes():
        report_df = plans.fetch_series_payloads(
            spark, data_dir, out_dir, service=service
        )
        return report_df.select("country", "outcome", "n_observations")

    (tmp_path / "first.json").write_bytes(make_response_body("1.0").encode())
    (tmp_path / "second.json").write_bytes(b"\xff not text")
    assert_same_rows(
        fetch_outcomes(),
        [("a", "ok", 1), ("b", "bad_body", None), ("c", "not_found", None)],
    )

    for series_id in ("first", "second"):
        (tmp_path / f"{series_id}.json").write_bytes(
            make_response_body("2.0", "4.0").encode()
        )
    assert_same_rows(
        fetch_outcomes(), [("a", "ok", 1), ("b", "ok", 2), ("c", "not_found", None)]
    )

    landing_path = f"{out_dir}/series_payloads"
    payloads_df = read_stored(spark, landing_path).select("series_id", "body").dropna()
    assert_same_rows(
        payloads_df,
        [
            ("first", make_response_body("1.0")),
            ("second", make_response_body("2.0", "4.0")),
        ],
    )
    assert_same_rows(
        plans.compile_quarterly_panel(
            spark, Inputs(spark, data_dir, series_payloads=landing_path)
        ),
        [("a", "2020Q1", 1.0), ("b", "2020Q1", 3.0)],
    )


def test_new_run_refetches_and_keeps_previous_payload_on_failure(
    spark, tables, out_dir
):
    data_dir = tables(series_manifest=[("a", "first"), ("b", "second")])

    def download(run_id, **responses):
        service = SeriesService(
            "{series_id}", attempts=1, transport=lambda url, _: responses[url]
        )
        return plans.fetch_series_payloads(
            spark, data_dir, out_dir, service=service, run_id=run_id
        )

    download(
        "monday",
        first=Response(200, make_response_body("1")),
        second=Response(200, make_response_body("2")),
    )
    report_df = download(
        "tuesday",
        first=Response(200, make_response_body("3")),
        second=Response(503, None),
    )
    assert_same_rows(
        report_df.select("country", "outcome"), [("a", "ok"), ("b", "http_error")]
    )
    inputs = Inputs(spark, data_dir, series_payloads=f"{out_dir}/series_payloads")
    panel_df = plans.compile_quarterly_panel(spark, inputs)
    assert_same_rows(panel_df, [("a", "2020Q1", 3.0), ("b", "2020Q1", 2.0)])


def test_run_resumes_regardless_of_age_until_closed(spark, tables, out_dir):
    data_dir = tables(series_manifest=[("a", "first"), ("b", "second")])
    old_rows = [(1, "first", NOON, 200, make_response_body("1"), "ok", 1, 9, "run-0")]
    landing_table = StoredTable(spark, f"{out_dir}/series_payloads", LANDING_SCHEMA)
    landing_table.append(spark.createDataFrame(old_rows, LANDING_SCHEMA))
    response = Response(200, make_response_body("1", "2"))
    service = SeriesService("{series_id}", transport=lambda *_: response)

    def fetch_observation_counts():
        report_df = plans.fetch_series_payloads(
            spark, data_dir, out_dir, service=service
        )
        return dict(report_df.select("country", "n_observations").collect())

    assert fetch_observation_counts() == {"a": 1, "b": 2}
    close_download_run(spark, out_dir)
    assert fetch_observation_counts() == {"a": 2, "b": 2}


def test_validation_requires_single_complete_json_object(spark):
    valid_body = make_response_body("1.0")
    # Deliberately malformed bodies; some could parse as a fragment of a larger JSON document.
    invalid_bodies = [
        f'{valid_body},"x":1',
        f'{valid_body},"intact":true}} <html>',
        f'{valid_body}],"x":[1',
        f"{valid_body},{{}}",
        f"{valid_body}]}}",
        f"{valid_body} {valid_body}",
        f"[{valid_body}]",
        f"null,{valid_body}",
        '{"note": NaN, "observations": []}',
        valid_body[:-1],
        "",
    ]
    valid_bodies = [valid_body, f" {valid_body}\n", '{"observations": []}']
    responses_df = spark.createDataFrame(
        [(200, body) for body in invalid_bodies + valid_bodies], ["http_status", "body"]
    )
    reasons = dict(validate_responses(responses_df).select("body", "reason").collect())
    assert reasons == dict.fromkeys(invalid_bodies, "bad_body") | dict.fromkeys(
        valid_bodies
    )


def test_access_key_does_not_leak_into_outputs(spark, tables, out_dir):
    service = SeriesService(
        "https://service.invalid/{series_id}?key={access_key}",
        ACCESS_KEY,
        transport=lambda url, _: Response(403, f"refused {url}"),
    )
    data_dir = tables(series_manifest=[("a", "first")])
    report_df = plans.fetch_series_payloads(spark, data_dir, out_dir, service=service)
    assert_same_rows(report_df, [("a", "first", "http_error", None, None)])
    assert ACCESS_KEY not in repr(
        [service, read_stored(spark, f"{out_dir}/series_payloads").collect()]
    )
    files = [path for path in Path(out_dir).rglob("*") if path.is_file()]
    assert not any(ACCESS_KEY.encode() in path.read_bytes() for path in files)


@pytest.mark.parametrize(
    ("statuses", "n_requests"),
    [([None, 429, 200], 3), ([503] * 5, 3), ([404, 200], 1), ([200], 1)],
)
def test_only_transient_failures_are_retried(statuses, n_requests):
    requested_urls = []

    def fake_transport(url, timeout):
        requested_urls.append(url)
        return Response(statuses[len(requested_urls) - 1], None)

    response = SeriesService(
        "x/{series_id}", backoff_seconds=0, transport=fake_transport
    ).request("a&b")
    assert requested_urls == ["x/a%26b"] * n_requests
    assert response.status == statuses[n_requests - 1]


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError("x", 502, "", {}, None), 502),
        (URLError("down"), None),
        (TimeoutError(), None),
    ],
)
def test_network_errors_are_converted_to_responses(monkeypatch, failure, status):
    def raise_error(url, timeout):
        raise failure

    monkeypatch.setattr(client, "urlopen", raise_error)
    assert client.open_url("https://service.invalid/", 1) == Response(status, None)


@pytest.fixture
def one_download(tables):
    values = ["3.0", ".", "5.0", ".", ".", None, "6.0", "n/a"]
    return tables(
        series_manifest=[("a", "s")],
        series_payloads=[
            (1, "s", NOON, 200, make_response_body(*values)),
            (2, "s", NOON, 200, make_response_body("9")[:-3]),
        ],
    )


def test_compile_skips_missing_values_and_quarantines_invalid_records(
    spark, one_download, out_dir
):
    panel_df = plans.compile_quarterly_panel(spark, one_download, out_dir)
    assert panel_df.collect() == [("a", "2020Q1", 4.0), ("a", "2020Q3", 6.0)]
    observations_df = read_stored(spark, f"{out_dir}/quarantine/observations")
    assert_same_rows(
        observations_df.select("ordinal", "urate", "reason"), [(7, "n/a", "bad_value")]
    )
    responses_df = read_stored(spark, f"{out_dir}/quarantine/responses")
    assert_same_rows(responses_df.select("fetch_id", "reason"), [(2, "bad_body")])


def test_strict_compile_raises_before_writing_panel(spark, one_download, out_dir):
    with pytest.raises(InputError, match="n/a"):
        plans.compile_quarterly_panel(spark, one_download, out_dir, strict=True)
    assert not Path(out_dir, "urate_quarterly").exists()
