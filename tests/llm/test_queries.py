"""Test the LLM queries and the corpus pipeline against the sample tables."""

import html
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from cyclefloor.llm import queries
from cyclefloor.llm.tables import SCHEMAS, read_table
from cyclefloor.llm.tokenizing import tokenizer_path
from cyclefloor.workspace import materialize
from tests.llm.support import (
    run_reference_sql,
    replace_words,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_extracted_page_text_matches_article_content(spark, sample_dir):
    def extract_article(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_same_rows(queries.extract_page_texts(spark, sample_dir), expected)


def test_trigram_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = queries.compute_ngram_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_reference_sql("unigram_baseline", sample_dir)
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_classifiers_reach_95_percent_accuracy_on_held_out_rows(
    spark, larger_sample_dir, query, table, is_right
):
    held_out_df = query(spark, larger_sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_table(spark, larger_sample_dir, table), "doc_id"
    )
    assert labelled_df.selectExpr(f"avg(int({is_right}))").first()[0] >= 0.95


def test_document_sizes_match_reference_and_rows_move_only_to_added_shard(
    spark, sample_dir
):
    rows = queries.assign_document_shards(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], run_reference_sql("document_sizes", sample_dir)
    )
    assert all(
        0 <= row.shard < 16 and row.grown_shard in (row.shard, 16) for row in rows
    )


def test_conversations_round_trip_through_prefix_trees(spark, sample_dir):
    digests = queries.compute_conversation_digests(
        read_table(spark, sample_dir, "conversations")
    )
    assert_same_rows(
        digests.drop("formatted_chars"), run_reference_sql("turn_digests", sample_dir)
    )


def test_nearest_vectors_reach_90_percent_recall(spark, sample_dir):
    approx_pairs = {
        (row[0], row[2])
        for row in queries.find_nearest_vectors(spark, sample_dir).collect()
    }
    exact_pairs = {
        (row[0], row[2])
        for row in run_reference_sql("exact_nearest_vectors", sample_dir)
    }
    assert len(approx_pairs) == len(exact_pairs) and len(
        approx_pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)


def test_packing_preserves_token_ids_with_near_minimal_sequence_count(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc.doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = queries.pack_documents(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert len({row.sequence_id for row in rows}) <= min_sequences + 1


def test_documents_quoting_benchmark_items_are_flagged_as_contaminated(
    spark, sample_dir
):
    contaminated_df = queries.find_benchmark_leaks(spark, sample_dir).filter(
        "contaminated"
    )
    assert_same_rows(
        contaminated_df.select("doc_id", "n_items"),
        run_reference_sql("verbatim_leaks", sample_dir),
    )


def test_deduplication_groups_exact_duplicates_and_keeps_one_per_class(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    rows = (
        queries.find_duplicate_classes(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert len({(row.text, row.class_id) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert sorted(row.doc_id for row in rows if row.keep) == sorted(
        {row.class_id for row in rows}
    )


def test_each_filter_stage_removes_its_injected_document(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars BETWEEN 1500 AND 4000"
    )
    first_text, second_text = (
        row.text for row in high_quality_df.orderBy("doc_id").take(2)
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    # Inject one synthetic document per filter, plus some edge-case rows.
    injected_texts = [
        " | ".join(first_text.split()),
        "Καλημέρα κόσμε, τι κάνεις σήμερα. Είναι μια ωραία μέρα για περίπατο στο πάρκο.",
        replace_words(first_text, 30),
        " ".join([*second_text.split()[::-1], benchmark_text]),
    ]
    rows = [
        (10_000 + i, text, None, None, None) for i, text in enumerate(injected_texts)
    ]
    rows += [
        (None, None, None, None, None),
        (20_000, "", "en", None, 0),
        tuple(docs.first()),
    ]
    rows.append((20_001, "\n".join([first_text, second_text] * 150), "en", None, None))
    docs = with_conflicting_columns(
        docs.union(make_df(spark, rows, SCHEMAS["documents"]))
    )

    for stage_index, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        filtered_df = materialize(stage(spark, docs, sample_dir), name)
        remaining_injected = filtered_df.filter(
            col("doc_id").between(10_000, 19_999)
        ).collect()
        assert sorted(row.doc_id for row in remaining_injected) == list(
            range(10_001 + stage_index, 10_004)
        ), name
        assert (
            filtered_df.columns == docs.columns
            and filtered_df.count() > 0.8 * docs.count()
        )
        docs = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), docs.select("doc_id")
    )


def test_language_filter_keeps_all_documents_when_no_language_is_known(
    spark, sample_dir
):
    docs = make_df(spark, [(1, "some words", None, None, None)], SCHEMAS["documents"])
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, sample_dir).collect()
        == docs.collect()
    )


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
