"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the
other input tables. The four filter stages preserve the input schema. The last stage returns a
packing manifest with the sequence position of every chunk of every remaining document.

In every stage, text is never truncated and null text is treated as empty. Rows with a null id are
processed normally, extra columns pass through regardless of name, and empty input gives empty
output. Duplicate rows get the same filter result, and deduplication keeps at most one of them.

The stages share one session, so each starts by releasing the memory freed by earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclefloor.llm.decontamination import drop_contaminated
from cyclefloor.llm.frames import spare_name, repartition_if_needed
from cyclefloor.llm.language_id import fit_language_identifier
from cyclefloor.llm.near_duplicates import drop_near_duplicates
from cyclefloor.llm.quality import fit_quality_classifier
from cyclefloor.llm.queries import MIN_QUALITY, build_packing_manifest
from cyclefloor.llm.tables import read_table
from cyclefloor.workspace import materialize, release_freed_memory

MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels; no-op without labels."""
    release_freed_memory(spark)
    score_col = spare_name("score")
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    scored_df = classifier.score(repartition_if_needed(docs), score_col=score_col)
    return scored_df.filter(col(score_col) >= MIN_QUALITY).drop(score_col)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``lang``.

    Rows with a null ``lang`` are scored but not trained on. Without training data, all rows pass.
    """
    release_freed_memory(spark)
    language_col = spare_name("language")
    score_col = spare_name("score")
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs
    scored_df = identifier.identify(
        repartition_if_needed(docs), language_col=language_col, score_col=score_col
    )
    return scored_df.filter(col(score_col) >= MIN_LANGUAGE_SCORE).drop(
        language_col, score_col
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    release_freed_memory(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    release_freed_memory(spark)
    return drop_contaminated(
        repartition_if_needed(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Empty text counts as one EOS token."""
    release_freed_memory(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
