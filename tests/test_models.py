"""Tests for queries with no SQL equivalent, using brute-force references or held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cyclefloor import plans
from cyclefloor.operators.clustering import cluster_rows
from cyclefloor.operators.effects import fit_two_way_fixed_effects
from cyclefloor.plans.models.classifier import score_downturns
from tests.awkward import make_edge_case_tables
from tests.support import (
    THREE_PEAKS,
    assert_same_rows,
    run_reference_query,
    parameters,
    make_quarterly_rows,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reference_result(query_name, data_dir):
    return run_reference_query(query_name, data_dir).to_pandas()


def join_with_estimates(result, data_dir):
    """Join a result 1:1 to the reference estimates and return (sorted joined rows, estimates)."""
    estimates_pdf = get_reference_result("estimate_floor", data_dir)
    result = result.toPandas()
    joined_pdf = result.merge(
        estimates_pdf[["country", "quarter", "urate", "urate_gap"]], validate="1:1"
    )
    assert len(joined_pdf) == len(result)
    return joined_pdf.sort_values(["country", "quarter"]), estimates_pdf


def dense_hp_filter(values, weights):
    second_diff = np.diff(np.eye(len(values)), 2, axis=0)
    return np.linalg.solve(
        np.diag(weights) + 1600 * second_diff.T @ second_diff, weights * values
    )


def compute_roc_auc(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_trend_matches_dense_hp_filter(spark, data_dir):
    result_pdf, estimates_pdf = join_with_estimates(
        plans.smooth_trend_gap(spark, data_dir), data_dir
    )
    assert len(result_pdf) == len(estimates_pdf)
    assert result_pdf.floor_gap.to_numpy() == approx(
        result_pdf.urate_gap.to_numpy(), abs=1e-9, nan_ok=True
    )
    for _, country_pdf in result_pdf.groupby("country"):
        trend = dense_hp_filter(country_pdf.urate.to_numpy(), np.ones(len(country_pdf)))
        assert country_pdf.trend.to_numpy() == approx(trend, abs=1e-8)
        assert country_pdf.trend_gap.to_numpy() == approx(
            country_pdf.urate.to_numpy() - trend, abs=1e-8
        )


def test_envelope_is_fixed_point_of_reweighted_hp_filter(spark, data_dir):
    result_pdf, estimates_pdf = join_with_estimates(
        plans.lower_envelope_floor(spark, data_dir), data_dir
    )
    assert len(result_pdf) == len(estimates_pdf)
    for _, country_pdf in result_pdf.groupby("country"):
        rates = country_pdf.urate.to_numpy()
        envelope = country_pdf.envelope.to_numpy()
        weights = np.where(rates > envelope, 0.05, 0.95)
        assert envelope == approx(dense_hp_filter(rates, weights), abs=1e-7)
        assert (
            country_pdf.envelope_floor == np.maximum(np.minimum(envelope, rates), 0)
        ).all()
        assert (country_pdf.envelope_gap == rates - country_pdf.envelope_floor).all()


def test_gap_effects_have_zero_mean_residuals(spark, data_dir):
    result_pdf, estimates_pdf = join_with_estimates(
        plans.common_gap_effects(spark, data_dir), data_dir
    )
    assert len(result_pdf) == estimates_pdf.urate_gap.count()
    reconstructed_gap = (
        result_pdf.country_effect + result_pdf.quarter_effect + result_pdf.residual
    )
    assert reconstructed_gap.to_numpy() == approx(
        result_pdf.urate_gap.to_numpy(), abs=1e-9
    )
    for keys, effect_col in (
        (["country"], "country_effect"),
        (["bloc", "quarter"], "quarter_effect"),
    ):
        assert result_pdf.groupby(keys).residual.mean().to_numpy() == approx(
            0, abs=1e-9
        )
        assert (result_pdf.groupby(keys)[effect_col].nunique() == 1).all()


def test_period_effects_are_centred_per_connected_component(spark):
    periods = {"a": [1, 3, 5], "b": [5, 7], "c": [2, 4], "d": [20]}
    values = iter([1.0, 2.0, 6.0, 10.0, 11.0, 3.0, 8.0, 5.0])
    rows = [
        ("g", unit, period, next(values))
        for unit in periods
        for period in periods[unit]
    ]
    panel_df = spark.createDataFrame(
        rows, "group string, unit string, period int, value double"
    )
    effects_df = (
        fit_two_way_fixed_effects(panel_df).select("period", "period_effect").distinct()
    )
    assert_same_rows(
        effects_df,
        [(1, -3.4), (3, -2.4), (5, 1.6), (7, 2.6), (2, -2.5), (4, 2.5), (20, 0.0)],
    )


def test_similar_gap_paths_match_exact_nearest_neighbours(spark, data_dir):
    gaps_pdf = get_reference_result("estimate_floor", data_dir).pivot(
        index="country", columns="quarter", values="urate_gap"
    )
    paths_pdf = gaps_pdf.iloc[:, -40:].dropna()
    peers = plans.similar_gap_paths(spark, data_dir).collect()
    assert len(peers) == 5 * len(paths_pdf) > 0
    for row in peers:
        distances = (
            (paths_pdf.drop(row.country) - paths_pdf.loc[row.country]) ** 2
        ).sum(axis=1) ** 0.5
        assert row.distance == approx(distances[row.peer], abs=1e-9)
        assert row.distance == approx(sorted(distances)[row.rank - 1], abs=1e-9)


def test_bootstrap_matches_reference_resampling(spark, larger_sample_dir):
    cycles_pdf = get_reference_result("cycle_summary", larger_sample_dir).sort_values(
        "cycle"
    )
    cycles_pdf["next_rise"] = cycles_pdf.groupby("country").rise.shift(-1)
    columns_by_relation = {
        "fall_on_rise": ["rise", "fall"],
        "rise_on_fall": ["fall", "next_rise"],
    }
    result_rows = plans.bounce_back_bootstrap(spark, larger_sample_dir).collect()
    assert {row.relation for row in result_rows} == columns_by_relation.keys()
    for row in result_rows:
        pairs_pdf = cycles_pdf.set_index("country")[
            columns_by_relation[row.relation]
        ].dropna()
        country_arrays = [
            country_pdf.to_numpy() for _, country_pdf in pairs_pdf.groupby("country")
        ]
        resamples = np.random.default_rng(0).integers(
            len(country_arrays), size=(4_000, len(country_arrays))
        )
        slopes = [
            np.polyfit(*np.vstack([country_arrays[i] for i in indices]).T, 1)[0]
            for indices in resamples
        ]
        assert row.n_countries == len(country_arrays)
        assert row.slope == approx(np.polyfit(*pairs_pdf.to_numpy().T, 1)[0])
        assert row.std_error == approx(np.std(slopes), rel=0.08)
        expected_ci = np.quantile(slopes, [0.025, 0.975])
        assert [row.ci_low, row.ci_high] == approx(expected_ci, abs=0.3 * row.std_error)


def test_classifier_is_accurate_on_held_out_years(spark, larger_sample_dir, out_dir):
    scored_df = plans.downturn_classifier(spark, larger_sample_dir, out_dir)
    labels_pdf = get_reference_result("flag_announced_turns", larger_sample_dir)
    labels_pdf = labels_pdf[["country", "quarter", "in_downturn"]]
    is_held_out = labels_pdf.quarter >= "2010Q1"
    assert_same_rows(
        scored_df.drop("probability"), labels_pdf[is_held_out].itertuples(index=False)
    )

    held_out_pdf = scored_df.dropna().toPandas()
    base_rate = labels_pdf[~is_held_out].in_downturn.dropna().astype(float).mean()
    assert compute_roc_auc(held_out_pdf.probability, held_out_pdf.label) > 0.88
    brier_scores = [
        ((prediction - held_out_pdf.label) ** 2).mean()
        for prediction in (held_out_pdf.probability, base_rate)
    ]
    assert brier_scores[0] < brier_scores[1] / 2

    # The saved model must reproduce the scores when future rates are excluded.
    panel_df = spark.read.parquet(f"{larger_sample_dir}/urate_quarterly.parquet")
    rescored_df = score_downturns(
        panel_df.filter("quarter <= '2012Q1'"), f"{out_dir}/downturn_model"
    )
    assert_same_rows(
        rescored_df.filter("quarter = '2012Q1'").drop("urate"),
        scored_df.filter("quarter = '2012Q1'").drop("label"),
    )


def test_held_out_announcements_do_not_leak_into_classifier(spark, awkward_dir, tables):
    rows_by_table = make_edge_case_tables()
    training_announcements = [
        row for row in rows_by_table["announced_turns"] if (row[1] or "") < "2010Q1"
    ]
    censored_dir = tables(
        urate_quarterly=rows_by_table["urate_quarterly"],
        announced_turns=training_announcements,
    )
    assert_same_rows(
        plans.downturn_classifier(spark, awkward_dir).drop("label"),
        plans.downturn_classifier(spark, censored_dir).drop("label"),
    )


@pytest.mark.parametrize(("kinds", "probability"), [([], 0.5), (["peak"], 0.8)])
def test_classifier_handles_insufficient_training_data(
    spark, tables, kinds, probability
):
    input_dir = tables(
        urate_quarterly=make_quarterly_rows("a", THREE_PEAKS, 2009)
        + make_quarterly_rows("new", [4], 2010),
        announced_turns=[("a", "2009Q1", kind, None) for kind in kinds],
    )
    scored_rows = plans.downturn_classifier(spark, input_dir).collect()
    assert [row.probability for row in scored_rows] == approx([probability] * 9)


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_sample_dir"])
def test_cycle_clusters_are_compact_and_deterministic(spark, request, folder):
    folder = request.getfixturevalue(folder)
    clusters_df = plans.cycle_shape_clusters(spark, folder)
    cycles_pdf = get_reference_result("cycle_summary", folder)
    joined_pdf = cycles_pdf.merge(clusters_df.toPandas(), how="outer", validate="1:1")
    assert len(joined_pdf) == len(cycles_pdf) and set(joined_pdf.cluster) == set(
        range(5)
    )

    features_pdf = joined_pdf[["rise", "fall", "downturn_rows", "recovery_rows"]]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(joined_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(scaled_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert joined_pdf.distance.to_numpy() == approx(
        distances[joined_pdf.index, joined_pdf.cluster], abs=1e-9
    )
    assert (distances.argmin(axis=1) == joined_pdf.cluster).mean() >= 0.99
    assert (joined_pdf.distance**2).sum() < 0.5 * (scaled_pdf**2).sum(axis=0).sum()
    assert_same_rows(plans.cycle_shape_clusters(spark, folder), clusters_df)


@pytest.mark.parametrize(
    "values", [[1.0], [1.0, 1.0, 2.0], [0.0] * 200 + [1e-7, 2e-7, 3e-7, 1e6]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    points_df = spark.createDataFrame(
        [(value, 7.0) for value in values], "x double, constant double"
    )
    clustered_rows = (
        cluster_rows(points_df, ["x", "constant"], k=5).distinct().collect()
    )
    assert (
        len(clustered_rows)
        == len({row.cluster for row in clustered_rows})
        == len(set(values))
    )
    assert [row.distance for row in clustered_rows] == approx(
        [0] * len(clustered_rows), abs=1e-9
    )


def test_regime_model_recovers_known_states_and_parameters(spark, tables):
    rng = np.random.default_rng(8)
    in_downturn = np.resize([False] * 18 + [True] * 6, 240)
    rates = 5 + (np.where(in_downturn, 0.6, -0.2) + rng.normal(0, 0.2, 240)).cumsum()
    rates_by_country = {
        "a": rates,
        "short": rates[:8],
        "constant": [4] * 30,
        "other": rates[100:200],
    }

    def fit_regimes(*countries):
        panel_rows = [
            row
            for country in countries
            for row in make_quarterly_rows(country, rates_by_country[country])
        ]
        input_dir = tables(
            urate_quarterly=panel_rows, country_parameters=parameters(*countries)
        )
        return plans.regime_switching_phases(spark, input_dir)

    phases_df = fit_regimes(*rates_by_country)
    country_pdf = phases_df.filter("country = 'a'").toPandas().sort_values("quarter")
    assert ((country_pdf.phase == "downturn") == in_downturn).mean() > 0.97
    assert [
        country_pdf.downturn_drift.max(),
        country_pdf.recovery_drift.max(),
    ] == approx([0.6, -0.2], abs=0.06)
    assert [
        country_pdf.downturn_duration.max(),
        country_pdf.recovery_duration.max(),
    ] == approx([6, 18], rel=0.25)
    unfitted_counts_df = (
        phases_df.filter("downturn_probability IS NULL").groupBy("country").count()
    )
    assert_same_rows(unfitted_counts_df, [("short", 8), ("constant", 30)])
    assert_same_rows(phases_df.filter("country = 'other'"), fit_regimes("other"))


def test_unsupervised_regimes_match_announced_downturns(spark, larger_sample_dir):
    phases_pdf = plans.regime_switching_phases(spark, larger_sample_dir).toPandas()
    joined_pdf = phases_pdf.merge(
        get_reference_result("flag_announced_turns", larger_sample_dir)
    ).dropna()
    assert (
        compute_roc_auc(joined_pdf.downturn_probability, joined_pdf.in_downturn) > 0.88
    )


def test_regime_probabilities_stay_in_range_on_edge_cases(spark, awkward_dir):
    phases_pdf, estimates_pdf = join_with_estimates(
        plans.regime_switching_phases(spark, awkward_dir), awkward_dir
    )
    assert len(phases_pdf) == len(estimates_pdf)
    for probability_col in ("downturn_probability", "filtered_probability"):
        assert phases_pdf[probability_col].dropna().between(0, 1).all()
