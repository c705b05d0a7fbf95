"""Clustering of cycles by shape."""

from pyspark.sql import DataFrame, SparkSession

from cyclefloor.operators.clustering import cluster_rows
from cyclefloor.plans.analysis.cycles import get_complete_cycles
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.workspace import materialize

SHAPE_FEATURES = ("rise", "fall", "downturn_rows", "recovery_rows")


def cycle_shape_clusters(
    spark: SparkSession, source: Source, *, n_clusters: int = 5
) -> DataFrame:
    """Cluster complete cycles by amplitude and duration, including the distance to the centroid."""
    cycles = get_complete_cycles(Inputs(spark, source)).select(
        "country", "cycle", *SHAPE_FEATURES
    )
    clustered = cluster_rows(
        materialize(cycles, "cycle-shapes"), SHAPE_FEATURES, n_clusters
    )
    return clustered.drop(*SHAPE_FEATURES)
