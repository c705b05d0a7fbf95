"""Tests for physical plan properties that determine scalability on a large cluster."""

import re
from datetime import UTC, datetime
from functools import partial

import pytest

from cyclefloor import Inputs, plans
from cyclefloor.plans.ingestion.downloads import build_downloaded_panel
from cyclefloor.plans.stages import build_published_gaps
from cyclefloor.sources.service import Response, SeriesService
from tests.support import parameters, make_quarterly_rows, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_gap_table_uses_one_shuffle_sort_and_python_pass(spark, sample_dir, plan_of):
    plan = plan_of(build_published_gaps(Inputs(spark, sample_dir)))
    plan_above_scan = plan[: plan.index("FileScan")]
    operators = re.findall(
        r"- (Exchange|Sort|Window|MapInArrow|\w+Join)\b", plan_above_scan
    )
    assert operators == ["MapInArrow", "Window", "Sort", "ShuffledHashJoin", "Exchange"]


@pytest.mark.parametrize(
    "query",
    [
        plans.estimate_floor,
        plans.shifted_floor,
        plans.floor_curve,
        plans.multi_measure_floor,
        plans.floor_timing_band,
        plans.realtime_gaps,
        plans.smooth_trend_gap,
    ],
)
def test_floor_variants_use_one_shuffle_and_python_pass(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("MapInArrow") == 1
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [plans.resample_observations, plans.rate_outliers, plans.seasonal_adjust_additive],
)
def test_feed_and_seasonal_queries_run_in_jvm(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas|SinglePartition|SortAggregate", plan)


def test_text_is_read_and_parsed_once(spark, sample_dir, plan_of):
    vintage_plan = plan_of(plans.vintage_gap_tables(spark, sample_dir))
    assert len(re.findall(r"RLIKE\(trim\(obs_date", vintage_plan)) == 1
    download_plan = plan_of(build_downloaded_panel(Inputs(spark, sample_dir)))
    assert (
        download_plan.count("from_json") == 1 and download_plan.count("posexplode") == 1
    )
    assert (
        "Join"
        not in download_plan[
            download_plan.index("posexplode") : download_plan.index("from_json")
        ]
    )


def test_native_frequency_gaps_partitions_by_series(spark, sample_dir, plan_of):
    last_shuffle = re.search(
        "Exchange .*", plan_of(plans.native_frequency_gaps(spark, sample_dir))
    )
    assert "series_id" in last_shuffle[0]


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(plans.widest_gaps_by_quarter(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    assert "youth_urate" not in plan_of(plans.adjusted_gap_table(spark, sample_dir))


@pytest.fixture
def split_joins(spark, plan_of):
    """Return a function that runs a query and lists the join keys of its AQE skew joins.

    Broadcast joins are disabled and skew thresholds are lowered to simulate large tables.
    """
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    def get_skew_join_keys(query, data_dir):
        with settings(spark, skew_join_conf):
            result_df = query(spark, data_dir)
            assert result_df.collect()
            return re.findall(r"Join\(skew=true\) \[(\w+)#", plan_of(result_df))

    return get_skew_join_keys


def test_dominant_country_triggers_skew_join(tables, split_joins):
    released_at = datetime(2020, 1, 1, tzinfo=UTC)
    observations = [
        ("giant", f"s{i}", "2019-01-01", str(i), released_at) for i in range(500)
    ]
    data_dir = tables(
        raw_observations=observations, country_parameters=parameters("giant")
    )
    assert "country" in split_joins(plans.native_frequency_gaps, data_dir)


def test_widely_shared_series_triggers_skew_join(spark, tables, out_dir, split_joins):
    data_dir = tables(series_manifest=[(f"district {i}", "shared") for i in range(200)])
    Inputs(spark, data_dir).read("series_manifest").repartition(4).write.parquet(
        out_dir
    )
    response = Response(200, '{"observations": []}')
    service = SeriesService("{series_id}", transport=lambda *_: response)
    fetch = partial(plans.fetch_series_payloads, service=service)
    assert "series_id" in split_joins(
        fetch, Inputs(spark, data_dir, series_manifest=out_dir)
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (plans.synchronous_groups, "component"),
        (plans.sibling_concordance, "parent_country"),
    ],
)
def test_parent_with_many_districts_triggers_skew_join(
    spark, tables, out_dir, split_joins, query, key
):
    names = [f"district {i}" for i in range(80)]
    data_dir = tables(
        urate_quarterly=[
            row for name in names for row in make_quarterly_rows(name, [5, 2, 6, 9] * 8)
        ],
        country_parameters=parameters(*names),
        country_directory=[(name, "giant", None, None) for name in names],
    )
    # AQE splits a skewed partition at map task boundaries, so the input needs multiple files.
    Inputs(spark, data_dir).read("country_directory").repartition(4).write.parquet(
        out_dir
    )
    assert key in split_joins(query, Inputs(spark, data_dir, country_directory=out_dir))
