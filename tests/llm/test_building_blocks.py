from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cyclefloor.llm import parcels
from cyclefloor.llm.frames import bounded_sample, add_group_row_number
from cyclefloor.llm.text import code_points, ngram_presence, shingle_hashes, word_hashes
from tests.llm.support import make_df, prose, make_shingles, words_of

TEXTS = st.lists(
    st.none() | st.text("abÉé1 ,\n€語😀", max_size=30), min_size=1, max_size=6
)
INTEGERS = st.integers(-(2**63), 2**63 - 1)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    words = word_hashes(pa.array(texts, pa.string()))
    assert words.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one([word for text in texts for word in words_of(text)], words.values)
    shingles = [
        shingle for text in texts for shingle in make_shingles(words_of(text), 3)
    ]
    assert_one_to_one(shingles, shingle_hashes(words, 3).values)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_do_not_depend_on_the_batch(texts):
    full_batch, single_row = (
        pa.array(batch, pa.string()) for batch in (texts, texts[-1:])
    )
    for hash_fn in (
        word_hashes,
        lambda batch: ngram_presence(code_points(batch), 4, 30),
    ):
        assert (
            hash_fn(full_batch).row(len(texts) - 1).tolist()
            == hash_fn(single_row).row(0).tolist()
        )


def test_presence_counts_each_ngram_once():
    texts = ["banana", "", prose(1, 20)]
    padded = [f" {text} " for text in texts]
    expected = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    actual = ngram_presence(code_points(pa.array(texts)), 3, 28)
    assert actual.lengths.tolist() == [len(ngrams) for ngrams in expected]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), INTEGERS, st.integers(0, 300))))
def test_packed_records_are_routed_to_their_shard_in_order(rows):
    shards, *records = np.array(rows, np.int64).reshape(-1, 3).T
    assert parcels.unpack(parcels.pack(records)).tolist() == np.array(records).tolist()
    packed = parcels.to_parcels(shards << 62, records, n_shards=4)
    unpacked = [
        (shard, *record)
        for shard, chunks in parcels.read_shards(iter([packed]))
        for chunk in chunks
        for record in chunk.T.tolist()
    ]
    assert unpacked == sorted(rows, key=lambda row: row[0])


def test_multi_stage_shuffle_routes_records_when_shards_exceed_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    values = np.arange(640)
    packed = parcels.to_parcels(values % 64 << 58, [values], n_shards=64)
    shuffled = parcels.shuffle_by_shard(
        spark.createDataFrame(pa.table(packed)), 64
    ).toArrow()
    values_by_shard = {
        shard: sorted(np.concatenate(list(chunks), axis=None).tolist())
        for shard, chunks in parcels.read_shards(shuffled.to_batches())
    }
    assert len(packed) == 4
    assert values_by_shard == {
        shard: list(range(shard, 640, 64)) for shard in range(64)
    }


def test_aggregating_many_duplicates_buffers_a_bounded_number_of_chunks():
    buffer_sizes = []

    def sum_records(records):
        buffer_sizes.append(records.shape[1])
        return [records[0].sum(keepdims=True)]

    chunks = (np.ones((1, parcels.RECORDS_PER_CHUNK), np.int64) for _ in range(12))
    assert (
        parcels.aggregate_chunks(chunks, sum_records)[0]
        == 12 * parcels.RECORDS_PER_CHUNK
    )
    assert max(buffer_sizes) <= 4 * parcels.RECORDS_PER_CHUNK


def test_row_numbers_are_consecutive_with_skewed_groups_and_duplicate_keys(spark):
    df = make_df(
        spark, [(min(i, 2), i % 50 or None) for i in range(400)], "kind int, key int"
    )
    numbered = add_group_row_number(
        df, "kind", ["key"], "number", n_slices=16
    ).collect()
    expected = [(0, 0), (1, 0), *((2, number) for number in range(398))]
    assert sorted((row.kind, row.number) for row in numbered) == expected


def test_sample_is_deduplicated_and_bounded_per_stratum(spark):
    rows = (
        [(f"text {i}", "many") for i in range(300)]
        + [("copy", "many")] * 300
        + [("x", "rare")]
    )
    df = make_df(spark, rows, "text string, label string")
    sample = bounded_sample(df, col("label"), max_rows=120, max_chars=10**6).collect()
    counts = Counter(row.label for row in sample)
    assert (
        len(set(sample)) == len(sample)
        and counts["rare"] == 1
        and 15 <= counts["many"] <= 60
    )
