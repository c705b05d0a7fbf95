"""Batch queries and jobs.

Each takes a Spark session and a directory of input tables, or `Inputs` if some tables are stored
elsewhere, and returns a DataFrame. Jobs that also write tables take an ``out_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""

from cyclefloor.plans.analysis.bounce_back import (
    bounce_back_bootstrap,
    bounce_back_regression,
)
from cyclefloor.plans.analysis.comovement import (
    common_gap_effects,
    parent_lead_lag,
    sibling_concordance,
    similar_gap_paths,
    synchronous_groups,
)
from cyclefloor.plans.analysis.cycles import (
    cycle_summary,
    episode_summary,
    pace_asymmetry,
    path_around_turns,
    phase_survival,
    recovery_times,
)
from cyclefloor.plans.analysis.regions import (
    bloc_gap_rollup,
    downturn_diffusion,
    hierarchy_gap_rollup,
)
from cyclefloor.plans.estimation.announced import (
    announced_peak_floor,
    dating_accuracy,
    flag_announced_turns,
)
from cyclefloor.plans.estimation.dating import (
    prepare_series,
    series_thresholds,
    turning_point_calendar,
    turning_points,
)
from cyclefloor.plans.estimation.floors import (
    estimate_floor,
    floor_curve,
    floor_fit_report,
    linear_floor_curve,
    shifted_floor,
)
from cyclefloor.plans.estimation.other_panels import (
    measure_gap_response,
    multi_measure_floor,
    multi_measure_floor_wide,
    native_frequency_gaps,
    order_value_gaps,
)
from cyclefloor.plans.estimation.seasonal import (
    residual_seasonality,
    seasonal_adjust_additive,
    seasonal_adjust_model_based,
    seasonal_adjust_multiplicative,
)
from cyclefloor.plans.estimation.sensitivity import (
    calibrate_multipliers,
    dating_delays,
    floor_timing_band,
    multiplier_sweep,
    realtime_gaps,
)
from cyclefloor.plans.ingestion.coverage import fill_panel_holes, panel_coverage
from cyclefloor.plans.ingestion.downloads import (
    compile_quarterly_panel,
    fetch_series_payloads,
    flatten_payloads,
)
from cyclefloor.plans.ingestion.feed import (
    clean_observations,
    feed_profile_approx,
    latest_observations,
    rate_outliers,
    release_revision_stats,
    resample_observations,
    splice_feed_series,
)
from cyclefloor.plans.ingestion.history import observation_history
from cyclefloor.plans.ingestion.parameters import load_parameters
from cyclefloor.plans.ingestion.reconciliation import source_reconciliation
from cyclefloor.plans.models.classifier import downturn_classifier
from cyclefloor.plans.models.clusters import cycle_shape_clusters
from cyclefloor.plans.models.forecasts import (
    forecast_backtest,
    gap_persistence,
    rate_forecast,
)
from cyclefloor.plans.models.regimes import regime_switching_phases
from cyclefloor.plans.models.trends import lower_envelope_floor, smooth_trend_gap
from cyclefloor.plans.publishing.audit import publication_audit
from cyclefloor.plans.publishing.dashboard import (
    gap_percentiles_approx,
    high_gap_spells,
    latest_gap_snapshot,
    widest_gaps_by_quarter,
)
from cyclefloor.plans.publishing.revisions import (
    gap_revision_report,
    turning_point_changes,
)
from cyclefloor.plans.publishing.variants import (
    adjusted_gap_table,
    combine_gap_estimates,
    feed_gap_table,
    vintage_gap_tables,
)

__all__ = [
    "adjusted_gap_table",
    "announced_peak_floor",
    "bloc_gap_rollup",
    "bounce_back_bootstrap",
    "bounce_back_regression",
    "calibrate_multipliers",
    "clean_observations",
    "combine_gap_estimates",
    "common_gap_effects",
    "compile_quarterly_panel",
    "cycle_shape_clusters",
    "cycle_summary",
    "dating_accuracy",
    "dating_delays",
    "downturn_classifier",
    "downturn_diffusion",
    "episode_summary",
    "estimate_floor",
    "feed_gap_table",
    "feed_profile_approx",
    "fetch_series_payloads",
    "fill_panel_holes",
    "flag_announced_turns",
    "flatten_payloads",
    "floor_curve",
    "floor_fit_report",
    "floor_timing_band",
    "forecast_backtest",
    "gap_percentiles_approx",
    "gap_persistence",
    "gap_revision_report",
    "hierarchy_gap_rollup",
    "high_gap_spells",
    "latest_gap_snapshot",
    "latest_observations",
    "linear_floor_curve",
    "load_parameters",
    "lower_envelope_floor",
    "measure_gap_response",
    "multi_measure_floor",
    "multi_measure_floor_wide",
    "multiplier_sweep",
    "native_frequency_gaps",
    "observation_history",
    "order_value_gaps",
    "pace_asymmetry",
    "panel_coverage",
    "parent_lead_lag",
    "path_around_turns",
    "phase_survival",
    "prepare_series",
    "publication_audit",
    "rate_forecast",
    "rate_outliers",
    "realtime_gaps",
    "recovery_times",
    "regime_switching_phases",
    "release_revision_stats",
    "resample_observations",
    "residual_seasonality",
    "seasonal_adjust_additive",
    "seasonal_adjust_model_based",
    "seasonal_adjust_multiplicative",
    "series_thresholds",
    "shifted_floor",
    "sibling_concordance",
    "similar_gap_paths",
    "smooth_trend_gap",
    "source_reconciliation",
    "splice_feed_series",
    "synchronous_groups",
    "turning_point_calendar",
    "turning_point_changes",
    "turning_points",
    "vintage_gap_tables",
    "widest_gaps_by_quarter",
]
