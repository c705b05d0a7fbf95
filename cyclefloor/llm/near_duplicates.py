"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

1. Deduplicate identical texts into one node, so that later steps never see exact duplicates.
2. Compute signatures by consistent weighted sampling, and bucket nodes that match on an LSH band.
3. Verify every member of a bucket against its leader. For most buckets, and for most members of a
   very large one, this is enough to put the members in one cluster.
4. If a bucket still spans several clusters, verify the members outside its largest cluster
   against all others, in tiles of bounded size.

The result is the same as verifying every pair in every bucket, but no step emits
all pairs, and no bucket or candidate list is capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    mix64,
    concat_ranges,
    segment_sums,
)
from cyclefloor.llm.frames import spare_name
from cyclefloor.llm.shingle_weights import (
    Batches,
    ShingleWeighting,
    Vectors,
    map_shingle_vectors,
)
from cyclefloor.llm.weighted_minhash import (
    ConsistentSampler,
    WeightedSet,
    band_keys,
    weighted_jaccard,
)
from cyclefloor.operators.graph import connected_components
from cyclefloor.operators.spreading import group_without_coalescing
from cyclefloor.workspace import materialize, scratch_table

PROFILE_SCHEMA = (
    "node long, rarity double, n_entries long, buckets array<long>, vector binary"
)
PROFILES_PER_BATCH = 256

# A serialized vector is its total weight followed by entries of this dtype.
ENTRY = np.dtype([("element", "<i8"), ("weight", "<f4")])


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Search settings. Texts match if their weighted Jaccard similarity is at least ``threshold``.

    Similarity is computed over shingles. LSH misses a pair of similarity ``s`` with probability
    ``(1 - s ** band_size) ** n_bands``: by default 1 in 20,000 at the threshold. ``tile_entries``
    only affects task size.
    """

    threshold: float = 0.8
    weighting: ShingleWeighting = ShingleWeighting()
    n_bands: int = 25
    band_size: int = 5
    tile_entries: int = 1 << 20


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Return each row's id and ``class_id``, the smallest id in its transitive duplicate cluster.

    Matching ignores case and punctuation, and a text shorter than a shingle counts as one
    shingle. Null text is treated as empty, and texts without words match only exact duplicates.
    Every row is returned, including duplicates. ``class_id`` is null only if all member ids are.
    """
    digests = docs.select(
        col(id_col).alias("id"), _text_digest(text_col).alias("digest")
    )
    clusters = _cluster_texts(docs, id_col, text_col, search)
    return digests.join(clusters, "digest").select(col("id").alias(id_col), "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Keep one full row with the smallest id from each `near_duplicate_classes` cluster."""

    def build_join_key(digest: Column, row_id_col: str) -> Column:
        return concat_ws(" ", F.hex(digest), col(row_id_col).cast("string"))

    key = spare_name("key")
    canonical = _cluster_texts(docs, id_col, text_col, search).filter("is_first")
    canonical_keys = canonical.select(
        build_join_key(col("digest"), "class_id").alias(key)
    )
    # Duplicates are dropped map-side, and the deduplication and join share a single shuffle.
    deduped = docs.withColumn(
        key, build_join_key(_text_digest(text_col), id_col)
    ).dropDuplicates([key])
    return deduped.join(canonical_keys, key).drop(key)


def _text_digest(text_col: str) -> Column:
    return substring(unhex(sha2(coalesce(col(text_col), lit("")), 256)), 1, 16)


def _cluster_texts(
    docs: DataFrame, id_col: str, text_col: str, search: NearDuplicateConfig
) -> DataFrame:
    """Return ``digest``, ``class_id`` and the canonical flag ``is_first`` per distinct text."""
    distinct_texts = (
        docs.groupBy(_text_digest(text_col).alias("digest"))
        .agg(F.min(id_col).alias("id"), first(text_col).alias("text"))
        .withColumns(
            {"node": monotonically_increasing_id(), "n_bytes": octet_length("text")}
        )
    )
    with scratch_table(distinct_texts, "distinct-texts") as texts:
        nodes = materialize(texts.select("node", "digest", "id"), "text-nodes")
        profile_fn = partial(_build_profiles, search)
        profiles = map_shingle_vectors(
            texts, search.weighting, profile_fn, PROFILE_SCHEMA
        )
        profiles = materialize(profiles, "text-profiles")

    components = materialize(
        nodes.join(_find_components(profiles, search), "node"), "linked-texts"
    )
    min_member = F.min(struct(col("id").isNull(), "id", "node")).alias("first")
    canonical = materialize(
        components.groupBy("component").agg(min_member), "first-texts"
    )
    canonical_by_node = components.join(canonical, "component").select("node", "first")
    clusters = nodes.join(canonical_by_node, "node", "left").select(
        "digest",
        coalesce("first.id", "id").alias("class_id"),
        coalesce(col("first.node") == col("node"), lit(True)).alias("is_first"),
    )
    return materialize(clusters, "text-classes")


def _find_components(profiles: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Assign a connected ``component`` to every ``node`` that shares a bucket with another."""
    members = profiles.select(
        "node", "rarity", "n_entries", explode("buckets").alias("bucket")
    )
    # The member with the most common shingles is the most likely source of the others.
    leaders = (
        members.groupBy("bucket")
        .agg(min_by("node", "rarity").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = members.drop("rarity").join(
        materialize(leaders, "bucket-leaders"), "bucket"
    )
    members = materialize(members, "bucket-members")

    def merge(components: DataFrame, edges: DataFrame) -> DataFrame:
        mapping = connected_components(materialize(edges, "text-links")).toDF(
            "component", "onward"
        )
        joined = components.join(mapping, "component", "left")
        return joined.select("node", coalesce("onward", "component").alias("component"))

    singletons = members.select("node", col("node").alias("component")).distinct()
    clusters = materialize(
        merge(singletons, _find_leader_edges(members, profiles, search)), "led-classes"
    )
    followers = members.filter((col("size") > 2) & (col("node") != col("leader")))
    return merge(
        clusters,
        _find_follower_edges(followers.join(clusters, "node"), profiles, search),
    )


def _find_leader_edges(
    members: DataFrame, profiles: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(
                _deserialize_vectors(batch["vector_a"]),
                _deserialize_vectors(batch["vector_b"]),
                strict=True,
            )
            is_similar = [weighted_jaccard(*pair) >= search.threshold for pair in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    vectors = profiles.select("node", "vector")
    return (
        members.filter(col("node") != col("leader"))
        .select(col("leader").alias("a"), col("node").alias("b"))
        .distinct()
        .join(vectors.toDF("a", "vector_a"), "a")
        .join(vectors.toDF("b", "vector_b"), "b")
        .mapInArrow(verify_pairs, "a long, b long")
    )


def _find_follower_edges(
    followers: DataFrame, profiles: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Find edges between components by comparing the non-leader members of each bucket."""
    followers = materialize(followers, "bucket-followers")
    total_entries = F.sum("n_entries")
    max_entries = F.max("n_entries")
    unresolved_buckets = (
        followers.groupBy("bucket", "component")
        .agg(total_entries.alias("n_entries"), bit_xor(xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(
            max_by("component", "n_entries").alias("largest"),
            ceil((total_entries - max_entries) / search.tile_entries).alias("n_rows"),
            ceil(total_entries / search.tile_entries).alias("n_columns"),
            bit_xor("roll").alias("roll"),
        )
        .filter(col("n_rows") > 0)
        # Deduplicate by membership hash: buckets of different bands often have identical followers.
        .dropDuplicates(["roll", "largest"])
    )

    def build_tiles(rows: Column, columns: Column) -> Column:
        return flatten(
            transform(rows, lambda r: transform(columns, lambda c: array(r, c)))
        )

    def index_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    node_hash = xxhash64("node")
    outside_largest = col("component") != col("largest")
    target_tiles = build_tiles(index_range("n_rows"), array("column"))
    probe_tiles = build_tiles(array_compact(array("row")), index_range("n_columns"))
    tiled_followers = (
        followers.join(materialize(unresolved_buckets, "open-buckets"), "bucket")
        .join(profiles.select("node", "vector"), "node")
        .withColumn("row", when(outside_largest, pmod(node_hash, "n_rows")))
        .withColumn("column", pmod(node_hash, "n_columns"))
        .withColumn("tile", explode(array_union(target_tiles, probe_tiles)))
        .select(
            "bucket",
            "tile",
            "component",
            "vector",
            col("row").eqNullSafe(col("tile")[0]).alias("is_probe"),
            (col("column") == col("tile")[1]).alias("is_target"),
        )
    )
    return group_without_coalescing(tiled_followers, "bucket", "tile").applyInArrow(
        lambda tile: _verify_tile(tile, search.threshold), "a long, b long"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with targets in other components and return edges that merge matches."""
    vectors = list(_deserialize_vectors(tile["vector"]))
    lengths = np.array([len(vector.elements) for vector in vectors])
    totals = np.array([vector.total for vector in vectors])
    bounds = lengths_to_bounds(lengths)
    weights = np.concatenate([vector.weights for vector in vectors]).astype(np.float64)
    uniques, codes = np.unique(
        np.concatenate([v.elements for v in vectors]), return_inverse=True
    )
    weight_sums = segment_sums(weights, bounds)
    probe_weights = np.zeros(len(uniques))

    old_labels = tile["component"].to_numpy()
    is_target = tile["is_target"].to_numpy()
    labels = old_labels.copy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        max_overlap = np.minimum(weight_sums, weight_sums[probe])
        is_candidate = max_overlap / (totals + totals[probe] - max_overlap) >= threshold
        targets = np.flatnonzero(is_target & is_candidate & (labels != labels[probe]))
        probe_idx = slice(*bounds[probe : probe + 2])
        target_idx = concat_ranges(bounds[targets], lengths[targets])
        probe_weights[codes[probe_idx]] = weights[probe_idx]
        min_weights = np.minimum(probe_weights[codes[target_idx]], weights[target_idx])
        probe_weights[codes[probe_idx]] = 0
        overlap = segment_sums(min_weights, lengths_to_bounds(lengths[targets]))
        matches = targets[
            overlap / (totals[targets] + totals[probe] - overlap) >= threshold
        ]
        labels[np.isin(labels, labels[matches])] = labels[probe]
    edges = np.unique(np.stack([old_labels, labels])[:, old_labels != labels], axis=1)
    return pa.table({"a": edges[0], "b": edges[1]})


def _build_profiles(search: NearDuplicateConfig, vectors: Vectors) -> Batches:
    """Build LSH profiles for vectors with enough shared shingle weight to reach the threshold."""
    sampler = ConsistentSampler(search.n_bands * search.band_size)

    def compute_bucket_keys(node: int, vector: WeightedSet) -> np.ndarray:
        elements = vector.elements
        weights = vector.weights
        # One placeholder represents the shingles unique to this text; collision odds are unchanged.
        if (unique_weight := vector.total - weights.sum()) > 0:
            elements = np.append(elements, mix64(np.array([node])).view(np.int64))
            weights = np.append(weights, unique_weight)
        return band_keys(sampler.sample(elements, weights), search.n_bands)

    candidates = (
        (n, v) for n, v in vectors if v.weights.sum() / v.total >= search.threshold
    )
    while batch := list(islice(candidates, PROFILES_PER_BATCH)):
        keys = np.concatenate(
            [compute_bucket_keys(node, vector) for node, vector in batch]
        )
        yield pa.record_batch(
            {
                "node": [node for node, _ in batch],
                "rarity": [vector.total / len(vector.elements) for _, vector in batch],
                "n_entries": [len(vector.elements) for _, vector in batch],
                "buckets": to_list_array(
                    keys, np.arange(len(batch) + 1) * search.n_bands
                ),
                "vector": [_serialize_vector(vector) for _, vector in batch],
            }
        )


def _serialize_vector(vector: WeightedSet) -> bytes:
    entries = np.rec.fromarrays([vector.elements, vector.weights], dtype=ENTRY)
    return np.array(vector.total, "<f8").tobytes() + entries.tobytes()


def _deserialize_vectors(column: pa.Array | pa.ChunkedArray) -> Iterator[WeightedSet]:
    for scalar in column:
        entries = np.frombuffer(scalar.as_buffer(), ENTRY, offset=8)
        total = np.frombuffer(scalar.as_buffer(), "<f8", count=1).item()
        yield WeightedSet(entries["element"], entries["weight"], total)
