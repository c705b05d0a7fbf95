"""Main-text extraction from web pages, using wrappers induced from all pages of each host.

Wrapper shapes are mergeable, so each task pre-aggregates its pages and only partial shapes are
shuffled. A salted, two-stage merge avoids skew from hosts that appear in every partition. Each page
is then aligned with its host's shape, and Spark counts the slots and the texts they contain.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    size,
    to_json,
    unhex,
    when,
)

from cyclefloor.llm.frames import spare_name
from cyclefloor.llm.html_tree import parse_html
from cyclefloor.llm.wrappers import (
    CONSTANT_SHARE,
    MIN_DISTINCT_ARTICLES,
    ROTATING_SHARE,
    Slot,
    main_text_from_counts,
    dump_wrapper,
    load_wrapper,
    merge_shapes,
    page_slot_stats,
    build_page_shape,
)
from cyclefloor.workspace import materialize

SHAPE_SCHEMA = "host string, shape string"
SLOT_STATS_SCHEMA = "slot: long, repeats: long, prose: long, texts: array<long>"
MAX_HOSTS_IN_MEMORY = 256
MERGE_SALTS = 256
# Up to this limit, each page gets all of its host's counts. Above it, a join selects those it needs.
MAX_INLINE_COUNTS = 256

Batches = Iterator[pa.RecordBatch]


class Wrappers(NamedTuple):
    """Materialized tables holding the ``shape`` of each ``host`` and its ``counts`` by ``key``."""

    shapes: DataFrame
    counts: DataFrame


def page_host(url: Column) -> Column:
    """Extract the lowercase host of a URL without a leading ``www.``, or null if it has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def induce_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> Wrappers:
    """Induce a wrapper for each host. Pages without a host are ignored."""
    host_pages_df = _select_host_pages(pages, url_col, html_col)
    shapes = _build_host_shapes(host_pages_df)
    return Wrappers(
        shapes,
        _aggregate_slot_counts(
            materialize(_compute_slot_stats(host_pages_df, shapes), "fills")
        ),
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: Wrappers | None = None,
    url_col: str = "url",
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add the main text of each full page, inducing ``wrappers`` from ``pages`` if not provided.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with one space in document order. Null, empty and boilerplate-only pages yield an empty string.
    If the URL is null or the host has no wrapper, extraction relies on the markup alone. Duplicate
    pages do not cause their article to be classified as template text. All rows and columns are
    preserved, except that an existing ``output_col`` is overwritten.
    """
    host_pages_df = _select_host_pages(pages, url_col, html_col)
    if wrappers is None:
        shapes = _build_host_shapes(host_pages_df)
        slot_stats_df = materialize(_compute_slot_stats(host_pages_df, shapes), "fills")
        counts = _aggregate_slot_counts(slot_stats_df)
    else:
        shapes, counts = wrappers
        slot_stats_df = _compute_slot_stats(host_pages_df, shapes)

    host_col, shape_col, host_counts_col, page_col, page_counts_col = map(
        spare_name, ("host", "shape", "all", "page", "own")
    )
    sizes_df = counts.groupBy("host").count()
    large_hosts_df = materialize(
        sizes_df.filter(col("count") > MAX_INLINE_COUNTS), "large-hosts"
    )
    counts_json = to_json(collect_set(array_prepend("counts", col("key")))).alias(
        "dumped"
    )
    host_counts_df = (
        counts.join(large_hosts_df, "host", "anti").groupBy("host").agg(counts_json)
    )
    wrappers_df = materialize(
        shapes.join(host_counts_df, "host", "left").toDF(
            host_col, shape_col, host_counts_col
        ),
        "wrappers",
    )
    # Materializing the wrappers lets Spark broadcast them if they fit, or else split skewed hosts.
    joined_df = pages.join(
        wrappers_df, page_host(col(url_col)) == col(host_col), "left"
    )
    counts_expr = col(host_counts_col)
    if not large_hosts_df.isEmpty():
        keys = explode(concat("slots.slot", flatten("slots.texts"))).alias("key")
        page_keys_df = slot_stats_df.join(large_hosts_df, "host", "semi").select(
            "host", "page", keys
        )
        matched_df = (
            page_keys_df.join(counts, ["host", "key"]).groupBy("page").agg(counts_json)
        )
        # These rows compress so well that their on-disk size could trigger an oversized broadcast.
        page_counts_df = materialize(
            matched_df.toDF(page_col, page_counts_col), "page-counts"
        ).hint("shuffle_hash")
        joined_df = joined_df.join(
            page_counts_df, _page_key(host_col, html_col) == col(page_col), "left"
        )
        counts_expr = coalesce(host_counts_col, page_counts_col)
    text = arrow_udf(_extract_texts, "string")(html_col, shape_col, counts_expr)
    return joined_df.withColumn(output_col, text).drop(
        host_col, shape_col, host_counts_col, page_col, page_counts_col
    )


def _select_host_pages(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    return pages.select(page_host(col(url_col)), html_col).toDF("host", "html").dropna()


def _page_key(host_col: str, html_col: str) -> Column:
    return unhex(sha2(concat(host_col, lit(" "), html_col), 256))


def _build_host_shapes(host_pages_df: DataFrame) -> DataFrame:
    shapes = (
        host_pages_df.mapInArrow(_emit_salted_shapes, f"{SHAPE_SCHEMA}, salt long")
        .repartition("host", "salt")
        .drop("salt")
        .sortWithinPartitions("host", "shape")
        .mapInArrow(
            lambda batches: _shapes_to_batches(_merge_shapes_by_host(batches)),
            SHAPE_SCHEMA,
        )
        .repartition("host")
        .sortWithinPartitions("host", "shape")
        .mapInArrow(
            lambda batches: _shapes_to_batches(_merge_shapes_by_host(batches)),
            SHAPE_SCHEMA,
        )
    )
    return materialize(shapes, "shapes")


def _compute_slot_stats(host_pages_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the ``host``, ``page`` key, ``witness`` and ``slots`` statistics for each page."""
    align_udf = arrow_udf(
        _align_pages,
        f"struct<witness: long, slots: array<struct<{SLOT_STATS_SCHEMA}>>>",
    )
    page_key = _page_key("host", "html").alias("page")
    stats = align_udf("html", "shape").alias("fills")
    return (
        host_pages_df.join(shapes, "host")
        .select("host", page_key, stats)
        .select("host", "page", "fills.*")
    )


def _aggregate_slot_counts(slot_stats_df: DataFrame) -> DataFrame:
    """Aggregate counts for each slot and each text that `wrappers.prune_to_template` would keep."""
    exploded_df = slot_stats_df.select("host", "witness", inline("slots"))
    slots_df = exploded_df.groupBy("host", "slot").agg(
        array(count("*"), F.sum("repeats"), F.sum("prose")).alias("counts"),
        count("*").alias("n_pages"),
        F.sum(size("texts")).alias("n_texts"),
    )
    recurring_df = (
        exploded_df.select("host", "slot", "witness", explode("texts").alias("key"))
        .groupBy("host", "slot", "key")
        .agg(count("*").alias("n_with"), count_distinct("witness").alias("n_witnesses"))
        .filter(col("n_witnesses") >= MIN_DISTINCT_ARTICLES)
    )
    slots_df = materialize(slots_df, "slots")
    recurring_df = materialize(recurring_df, "recurring")
    totals_df = recurring_df.groupBy("host", "slot").agg(
        F.sum("n_with").alias("n_recurring")
    )
    is_rotating = col("n_recurring") >= ROTATING_SHARE * col("n_texts")
    min_count = (
        when(is_rotating, 0).otherwise(CONSTANT_SHARE * col("n_pages")).alias("enough")
    )
    thresholds_df = materialize(
        slots_df.join(totals_df, ["host", "slot"]).select("host", "slot", min_count),
        "bars",
    )
    template_df = recurring_df.join(thresholds_df, ["host", "slot"]).filter(
        col("n_with") >= col("enough")
    )
    counts = slots_df.select("host", col("slot").alias("key"), "counts")
    return materialize(
        counts.union(template_df.select("host", "key", array("n_with"))), "counts"
    )


def _iter_key_values(batches: Batches) -> Iterator[tuple[str, str]]:
    for batch in batches:
        yield from (
            (key.as_py(), value.as_py())
            for key, value in zip(*batch.columns, strict=True)
        )


def _shapes_to_batches(shapes: Iterable[tuple[str, Slot]]) -> Batches:
    rows = ({"host": host, "shape": dump_wrapper(shape)} for host, shape in shapes)
    while chunk := list(islice(rows, MAX_HOSTS_IN_MEMORY)):
        yield pa.RecordBatch.from_pylist(chunk)


def _emit_salted_shapes(batches: Batches) -> Batches:
    """Yield partial shapes salted by partition ID, so retried tasks shuffle deterministically."""
    salt = TaskContext.get().partitionId() % MERGE_SALTS
    for batch in _merge_page_shapes(batches):
        yield batch.append_column("salt", pa.repeat(salt, len(batch)))


def _merge_page_shapes(batches: Batches) -> Batches:
    shapes_by_host = {}
    for host, html in _iter_key_values(batches):
        page_shape = build_page_shape(parse_html(html))
        if (
            host_shape := shapes_by_host.setdefault(host, page_shape)
        ) is not page_shape:
            merge_shapes(host_shape, page_shape)
        if len(shapes_by_host) >= MAX_HOSTS_IN_MEMORY:
            yield from _shapes_to_batches(shapes_by_host.items())
            shapes_by_host = {}
    yield from _shapes_to_batches(shapes_by_host.items())


def _merge_shapes_by_host(batches: Batches) -> Iterator[tuple[str, Slot]]:
    for host, rows in groupby(_iter_key_values(batches), itemgetter(0)):
        partial_shapes = (load_wrapper(serialized) for _, serialized in rows)
        shape = next(partial_shapes)
        for partial_shape in partial_shapes:
            merge_shapes(shape, partial_shape)
        yield host, shape


def _iter_rows_by_shape(shapes: pa.Array) -> Iterator[tuple[int, Slot | None]]:
    """Yield (row index, shape) pairs grouped by shape, so each shape is deserialized only once."""
    encoded = shapes.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_pylist()
    for code, rows in groupby(
        sorted(range(len(codes)), key=codes.__getitem__), codes.__getitem__
    ):
        serialized = encoded.dictionary[code].as_py()
        shape = load_wrapper(serialized) if serialized else None
        yield from ((row, shape) for row in rows)


def _align_pages(pages: pa.Array, shapes: pa.Array) -> pa.Array:
    stats, int64 = [None] * len(pages), pa.int64()
    for row, shape in _iter_rows_by_shape(shapes):
        stats[row] = page_slot_stats(parse_html(pages[row].as_py()), shape)
    slot_type = pa.struct(
        {"slot": int64, "repeats": int64, "prose": int64, "texts": pa.list_(int64)}
    )
    return pa.array(stats, pa.struct({"witness": int64, "slots": pa.list_(slot_type)}))


def _extract_texts(pages: pa.Array, shapes: pa.Array, counts: pa.Array) -> pa.Array:
    texts = [""] * len(pages)
    for row, shape in _iter_rows_by_shape(shapes):
        counts_by_key = {
            key: values for key, *values in json.loads(counts[row].as_py() or "[]")
        }
        texts[row] = main_text_from_counts(
            parse_html(pages[row].as_py() or ""), shape, counts_by_key
        )
    return pa.array(texts, pa.string())
