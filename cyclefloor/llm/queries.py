"""Queries that run each operator on its full table, given a SparkSession and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cyclefloor.llm.decontamination import find_leaks
from cyclefloor.llm.frames import repartition_if_needed
from cyclefloor.llm.html_extraction import extract_main_text
from cyclefloor.llm.language_id import fit_language_identifier
from cyclefloor.llm.language_model import fit_language_model
from cyclefloor.llm.near_duplicates import near_duplicate_classes
from cyclefloor.llm.packing import pack_pieces
from cyclefloor.llm.permutation_index import build_permutation_index
from cyclefloor.llm.prefix_trees import build_prefix_trees, unfold_conversations
from cyclefloor.llm.quality import fit_quality_classifier
from cyclefloor.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from cyclefloor.llm.tables import read_table
from cyclefloor.llm.tokenizing import tokenize_pieces, tokenizer_path

N_SHARDS = 16
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
QUERY_EVERY, N_NEIGHBOURS = 50, 5
MIN_QUALITY = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` cast to string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = repartition_if_needed(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def compute_ngram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    held_out = in_fold(2, 7)
    docs = repartition_if_needed(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    model = fit_language_model(docs, train=~held_out)
    return model.score_corpus().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tries.words.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(0, 5).alias("held_out")
    )
    identifier = fit_language_identifier(docs.filter(~col("held_out")))
    return identifier.identify(repartition_if_needed(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def assign_document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17.

    The assignment depends only on ``doc_id`` and the shard count. Null text has the same size and
    checksum as an empty string.
    """
    text = coalesce("text", lit(""))
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = rendezvous_shard(col("doc_id"), uniform_shard_weights(N_SHARDS + 1))
    return assign_shards(records, "doc_id", uniform_shard_weights(N_SHARDS)).withColumn(
        "grown_shard", new_shard
    )


def compute_conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute digests of conversations reconstructed from prefix trees, to audit the formatting."""
    tokenizer_file = tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    conversations = unfold_conversations(
        build_prefix_trees(turns, tokenizer_file), tokenizer_file
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def find_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, excluding the vector itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return build_permutation_index(vectors).search(queries, N_NEIGHBOURS)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences; return each piece's position and token checksum."""
    pieces = tokenize_pieces(
        repartition_if_needed(docs),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        end_id=END_ID,
        max_length=SEQUENCE_LENGTH,
        by_word=True,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def find_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents into classes and flag the one to ``keep`` in each."""
    classes = near_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return classes.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on four of five folds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return (
        fit_quality_classifier(docs, labels)
        .score(repartition_if_needed(docs))
        .select(
            "doc_id",
            in_fold(0, 5).alias("held_out"),
            "score",
            (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and max similarity."""
    docs = repartition_if_needed(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )
