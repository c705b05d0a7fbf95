"""Comovement between economies: siblings, parents and children, blocs, and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cyclefloor.functions.gaps import ROUNDING_TOLERANCE
from cyclefloor.functions.periods import quarter_from_index
from cyclefloor.functions.statistics import fit_line
from cyclefloor.operators.blocs import attach_bloc
from cyclefloor.operators.concordance import (
    MIN_COMMON_QUARTERS,
    compare_siblings,
    link_siblings,
    build_phase_profiles,
    are_profiles_linked,
)
from cyclefloor.operators.effects import fit_two_way_fixed_effects
from cyclefloor.operators.episodes import is_downturn
from cyclefloor.operators.graph import connected_components
from cyclefloor.operators.neighbours import find_nearest_neighbours
from cyclefloor.operators.panel import (
    latest_quarter_index,
    add_quarter_index,
    collect_series_arrays,
)
from cyclefloor.operators.spreading import salted_join
from cyclefloor.plans.stages import build_dated_rates, build_floored_rates
from cyclefloor.series import Series
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.workspace import materialize

GAPS = Series(keys=("country",), time="period", value="gap")
MAX_LEAD = 8
PATH_QUARTERS = 40


def sibling_concordance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute phase concordance and gap correlation between economies with the same parent."""
    inputs = Inputs(spark, source)
    profiles = build_phase_profiles(_label_phases(build_floored_rates(inputs), "gap"))
    return compare_siblings(profiles, inputs.read("country_directory"))


def synchronous_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group economies into connected components linked by near-identical phases.

    Links can connect siblings, or a parent and its child. Each group is named after its first
    member in code point order. A country without links forms a singleton group.
    """
    inputs = Inputs(spark, source)
    hierarchy = inputs.read("country_directory").select("country", "parent_country")
    profiles = materialize(
        build_phase_profiles(_label_phases(build_dated_rates(inputs))), "phase-profiles"
    )
    links = link_siblings(profiles, hierarchy).unionByName(
        _link_children_to_parents(profiles, hierarchy)
    )
    links = materialize(links, "phase-links")

    edges = links.select(col("country").alias("a"), col("joined_to").alias("b"))
    members = materialize(
        connected_components(edges).toDF("country", "component"), "groups"
    )
    groups = members.groupBy("component").agg(
        F.min("country").alias("group_name"), count("*").alias("group_size")
    )
    # Spark's skew join handling can split a very large group only if both sides are plain tables.
    labelled_members = members.join(
        materialize(groups, "group-names").hint("merge"), "component"
    )
    link_counts = links.groupBy("country").agg(F.sum("n_links").alias("n_links"))
    return (
        profiles.select("country")
        .join(labelled_members.hint("merge"), "country", "left")
        .join(link_counts.hint("merge"), "country", "left")
        .withColumn("group_name", coalesce("group_name", "country"))
        .fillna({"group_size": 1, "n_links": 0})
        .select("country", "group_name", "group_size", "n_links")
    )


def parent_lead_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Find the number of quarters by which each district's gap leads (positive) or lags its parent's.

    The best lead maximizes the correlation. Near-ties go to the smallest absolute lead, then to
    the negative one. Each series is shuffled as a single row, and comparisons are partitioned by
    district rather than by parent.
    """
    inputs = Inputs(spark, source)
    gap_series = materialize(
        collect_series_arrays(_load_gaps(inputs), GAPS), "gap-paths"
    )
    hierarchy = inputs.read("country_directory").select("country", "parent_country")
    parent_series = gap_series.toDF("parent_country", "parent_start", "parent_path")
    with_parents = salted_join(
        hierarchy, parent_series, "parent_country", spread_by="country"
    )
    pairs = with_parents.join(gap_series.hint("merge"), "country")

    lead = col("lead")
    parent_index = col("start") + col("step") + lead - col("parent_start")
    regression = fit_line(col("gap"), col("parent_gap"), MIN_COMMON_QUARTERS)
    correlations = (
        pairs.withColumn("lead", explode(sequence(lit(-MAX_LEAD), lit(MAX_LEAD))))
        .select("*", posexplode("path").alias("step", "gap"))
        .withColumn("parent_gap", get("parent_path", parent_index))
        .groupBy("country", "parent_country", "lead")
        .agg(
            regression.correlation.alias("correlation"),
            regression.n_pairs.alias("n_pairs"),
        )
    )

    country_window = Window.partitionBy("country")
    return (
        correlations.withColumn("highest", F.max("correlation").over(country_window))
        .filter(col("correlation") >= col("highest") - ROUNDING_TOLERANCE)
        .withColumn(
            "choice", row_number().over(country_window.orderBy(F.abs(lead), lead))
        )
        .filter(col("choice") == 1)
        .select(
            "country",
            "parent_country",
            lead.alias("best_lead"),
            "correlation",
            "n_pairs",
        )
    )


def common_gap_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each gap into a country fixed effect, a bloc-quarter effect and a residual."""
    inputs = Inputs(spark, source)
    gaps = attach_bloc(_load_gaps(inputs), inputs.read("country_directory"))
    column_mapping = {"country": "unit", "bloc": "group", "gap": "value"}
    return fit_two_way_fixed_effects(gaps.withColumnsRenamed(column_mapping)).select(
        col("unit").alias("country"),
        quarter_from_index(col("period")).alias("quarter"),
        col("group").alias("bloc"),
        col("unit_effect").alias("country_effect"),
        col("period_effect").alias("quarter_effect"),
        "residual",
    )


def similar_gap_paths(
    spark: SparkSession, source: Source, *, peers: int = 5
) -> DataFrame:
    """Find each country's nearest neighbours by Euclidean distance over the last ten years of gaps.

    Only countries with a gap value in all of those quarters are included. Distances are exact, but
    the search is approximate: it probes only the regions nearest each vector and may miss a peer.
    """
    inputs = Inputs(spark, source)
    age = latest_quarter_index(inputs.read("urate_quarterly")) - col("period")
    vectors = (
        _load_gaps(inputs)
        .filter(age < PATH_QUARTERS)
        .groupBy(col("country").alias("name"))
        .agg(sort_array(collect_list(struct("period", "gap")))["gap"].alias("vector"))
        .filter(size("vector") == PATH_QUARTERS)
    )
    neighbours = find_nearest_neighbours(materialize(vectors, "recent-paths"), peers)
    return neighbours.withColumnRenamed("name", "country")


def _load_gaps(inputs: Inputs) -> DataFrame:
    gaps = build_floored_rates(inputs).dropna(subset="gap")
    return add_quarter_index(gaps).select("country", "period", "gap")


def _label_phases(dated_rates: DataFrame, *extra_cols: str) -> DataFrame:
    """Label each row with a ``downturn`` flag, which is null up to the country's first peak."""
    downturn = when(col("episode") > 0, is_downturn()).alias("downturn")
    return add_quarter_index(dated_rates).select(
        "country", "period", downturn, *extra_cols
    )


def _link_children_to_parents(profiles: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return parent-child links with the same schema as the output of `link_siblings`."""
    child = col("country")
    parent = col("parent_country")
    # A country that is its own parent is already counted as a sibling of its children.
    self_parents = hierarchy.filter(child == parent).select("parent_country")
    pairs = (
        hierarchy.dropna()
        .join(self_parents.hint("merge"), "parent_country", "left_anti")
        .select(least(child, parent).alias("a"), greatest(child, parent).alias("b"))
        .distinct()
    )
    return (
        pairs.hint("shuffle_hash")
        .join(profiles.toDF("a", "profile_a"), "a")
        .join(profiles.toDF("b", "profile_b").hint("merge"), "b")
        .filter(are_profiles_linked(col("profile_a"), col("profile_b")))
        .select(
            explode(array("a", "b")).alias("country"),
            col("a").alias("joined_to"),
            lit(1).cast("bigint").alias("n_links"),
        )
    )
