"""Groups of texts whose word n-gram sets have a high Jaccard similarity.

The join is a blocked sparse product of the document by n-gram incidence matrix
with its transpose. Rows fall into blocks: documents that agree on one of many
min-hash bands share a block, and overlapping blocks are joined into one. Inside
a block, column stripes of the incidence matrix are multiplied and added up, so
each pair of rows gets its exact overlap count; pairs whose sizes or counts stay
below the bound that the similarity implies are discarded.

Texts with equal sets are one row of the matrix, however many copies exist.
Large blocks are cut into row tiles of ``TILE`` documents of similar set size. A pair of
tiles that can link by size is a task's work, and a task returns one row per
document, never pairs.

The bands miss a pair that is just at the threshold with a chance below 1e-7,
and a more similar pair with a far smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.llm.arrow import with_text_columns
from critiq.llm.graph import connected_components
from critiq.llm.storage import keep, with_possible
from critiq.llm.words import TextBatch, mix

#: Documents in one row tile of a block.
TILE = 1024
#: Distinct n-grams in one column stripe of a product.
STRIPE = 4096
MISS = 1e-7


def band_shape(similarity: float) -> tuple[int, int]:
    """Rows per band and number of bands for a chance of a miss below ``MISS``."""
    rows = max(1, round(math.log(0.4) / math.log(similarity))) if similarity < 1 else 1
    hit = similarity**rows
    return rows, 1 if hit >= 1 else math.ceil(math.log(MISS) / math.log(1 - hit))


def _bands(value: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """Min-hash bands of one set; the band's number is part of its value."""
    short = (value >> np.uint64(32)).astype(np.uint32)
    least = np.empty(len(factors), dtype=np.uint32)
    for k in range(0, len(factors), 32):
        least[k : k + 32] = (factors[k : k + 32, None] * short[None, :]).min(axis=1)
    rows = least.reshape(bands, -1).astype(np.uint64)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        out = mix(out + rows[:, k])
    return out.view(np.int64)


def _set_key(value: np.ndarray) -> int:
    """One number for a whole set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(value).sum() + np.uint64(len(value))]))[0].astype(np.int64))


def _sketcher(words: int, similarity: float):
    rows, bands = band_shape(similarity)
    factors = np.random.default_rng(7).integers(0, 1 << 31, rows * bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def start():
        seen: dict[int, np.ndarray] = {}

        def compute(column: pa.Array) -> list:
            keys, sizes, bands_of = [], [], []
            for value in TextBatch(column, lower=True).shingle_sets(words):
                sizes.append(len(value))
                if not len(value):
                    keys.append(None)
                    bands_of.append(None)
                    continue
                key = _set_key(value)
                if key not in seen:
                    if len(seen) >= 4096:
                        seen.clear()
                    seen[key] = _bands(value, factors, bands)
                keys.append(key)
                bands_of.append(seen[key])
            return [keys, sizes, bands_of]

        return compute

    return start


def _set_reader(words: int):
    def start():
        def compute(column: pa.Array) -> list:
            sets = TextBatch(column, lower=True).shingle_sets(words)
            return [[_set_key(v) if len(v) else None for v in sets], [v.tobytes() for v in sets]]

        return compute

    return start


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sorted distinct arrays."""
    value = np.concatenate([*left, *right])
    row = np.repeat(np.arange(len(left) + len(right)), [len(v) for v in (*left, *right)])
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    new = np.append(True, value[1:] != value[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    if not len(column):
        return counts
    column = np.cumsum(np.append(True, column[1:] != column[:-1])) - 1
    for first in range(0, int(column[-1]) + 1, STRIPE):
        a, b = np.searchsorted(column, [first, first + STRIPE])
        block = np.zeros((len(left) + len(right), min(STRIPE, int(column[b - 1]) - first + 1)), dtype=np.float32)
        block[row[a:b], column[a:b] - first] = 1
        counts += block[: len(left)] @ block[len(left) :].T
    return counts


def _similar(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> np.ndarray:
    """Which pairs reach the similarity; pairs of impossible sizes never count."""
    a = left["size"].to_numpy()[:, None].astype(np.int64)
    b = right["size"].to_numpy()[None, :].astype(np.int64)
    fits = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    if not fits.any():
        return fits
    shared = overlap_counts(list(left["value"]), list(right["value"])).astype(np.int64)
    return fits & (100 * shared >= percent * (a + b - shared))


def _roots(linked: np.ndarray) -> np.ndarray:
    """Position of the first member of each row's component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], todo = i, [i]
            while todo:
                more = np.flatnonzero(linked[todo].any(axis=0) & (root < 0))
                root[more] = i
                todo = more.tolist()
    return root


def _join_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links inside one tile, or between two tiles of a block."""
    rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
    if rows["left"].iloc[0] == rows["right"].iloc[0]:
        linked = _similar(rows, rows, percent)
        np.fill_diagonal(linked, False)
    else:
        linked = np.zeros((len(rows), len(rows)), dtype=bool)
        one = np.flatnonzero(rows["tile"] == rows["left"])
        two = np.flatnonzero(rows["tile"] == rows["right"])
        if len(one) and len(two):
            part = _similar(rows.iloc[one], rows.iloc[two], percent)
            linked[np.ix_(one, two)] = part
            linked[np.ix_(two, one)] = part.T
    node = rows["node"].to_numpy()
    links = linked @ rows["copies"].to_numpy(dtype=np.int64)
    return pd.DataFrame({"node": node, "root": node[_roots(linked)], "links": links})


def _join_task(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A task's rows come sorted by (pool, block, left, right)."""
        rest = None
        keys = ["pool", "block", "left", "right"]
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            rest = batch[last]
            yield from whole(batch[~last])
        if rest is not None:
            yield from whole(rest)

    def whole(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        done = []
        for _, block in rows.groupby(["block", "left", "right"], sort=False):
            value = [np.frombuffer(v, np.uint64) for v in block["value"]]
            done.append(_join_block(block.assign(value=value, size=[len(v) for v in value]), percent))
        if done:
            yield pd.concat(done, ignore_index=True)

    return run


def _tile_number(size_class: Column, place: Column) -> Column:
    return size_class.cast("long") * (1 << 32) + place


def _tiles_of(size_class: Column) -> Column:
    """Numbers of all tiles of a size class of the block; none if it has no sets."""
    count = F.try_element_at("tiles", size_class)
    every = F.transform(F.sequence(F.lit(0), count - 1), lambda place: _tile_number(size_class, place))
    return F.when(count.isNotNull(), every).otherwise(F.array().cast("array<long>"))


def jaccard_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    extra: list[str] | None = None,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A-Z) runs of non-space characters; a document's set
    holds its distinct runs of ``words`` words, or its whole sequence if that is
    shorter. Returns one row per document: the id, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links) and ``n_links`` (number
    of other documents it is linked with, copies included).

    Null, empty and blank texts have empty sets and link with nothing; their
    component is their own id. Repeated rows are documents of their own with
    equal ids. Rows with a null id take part but never name a component. An
    empty table gives an empty result. Columns named in ``extra`` are passed on.
    """
    extra = extra or []
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), *extra)
    fields = "node long, n_shingles long, bands array<long>"
    rows = keep(with_text_columns(source, "text", ["id", *extra], fields, _sketcher(words, percent / 100)), "sketches")

    found = rows.where("node is not null")
    sets = found.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    sets = keep(sets, "sets")
    members = sets.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    near = members.join(shared, "band").select("a", F.col("node").alias("b"))
    blocks = connected_components(near)

    # Sets in size classes farther apart than one are too different in size to link.
    ratio = math.log(100 / percent) if percent < 100 else 1.0
    placed = blocks.join(sets.drop("bands"), "node").withColumn("class", F.floor(F.log("size") / ratio + 1e-9).cast("int"))
    placed = keep(placed, "placed")
    sizes = placed.groupBy("component", "class").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiles = sizes.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("class", "tiles"))).alias("tiles"))
    picked = placed.join(tiles, "component").select(
        F.col("node").alias("expected"),
        F.col("first_id").alias("id"),
        F.col("component").alias("block"),
        "copies",
        _tile_number(F.col("class"), F.pmod(F.xxhash64("node"), F.try_element_at("tiles", F.col("class")))).alias("tile"),
        F.flatten(F.array(*[_tiles_of(F.col("class") + step) for step in (-1, 0, 1)])).alias("others"),
    )
    picked = keep(picked, "picked")
    # A set whose documents all lack an id is read through its null-id rows.
    needed = with_possible(source, F.xxhash64("id"), picked.select(F.xxhash64("id").alias("key"))).where("__possible")
    texts = needed.join(picked.hint("merge"), needed.id.eqNullSafe(picked.id)).drop(picked.id)
    columns = ["expected", "block", "others", "copies", "tile"]
    values = with_text_columns(texts, "text", columns, "node long, value binary", _set_reader(words))
    values = values.where("node = expected").drop("expected")
    tiled = (
        values.withColumn("other", F.explode("others"))
        .withColumn("left", F.least("tile", "other"))
        .withColumn("right", F.greatest("tile", "other"))
        .withColumn("pool", F.xxhash64("block", "left", "right"))
        .select("pool", "block", "left", "right", "tile", "copies", "node", "value")
        .repartition("pool")
        .sortWithinPartitions("pool", "block", "left", "right")
    )
    linked = keep(tiled.mapInPandas(_join_task(percent), "node long, root long, links long"), "joined")

    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    named = sets.select("node", "first_id", "copies").join(groups, "node", "left").join(links, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", F.when(F.col("node").isNull(), F.col("id"))).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        *extra,
    )


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each similarity group, that of the smallest ``doc_id``.

    Of rows repeated as a whole document (id and text), one stays. Documents
    without words stay, as do those of groups in which no row has an id.
    """
    text_key = F.xxhash64("text").alias("__text_key")
    found = jaccard_groups(docs.select("doc_id", "text", text_key), words=words, percent=percent, extra=["__text_key"])
    found = keep(found.where("n_shingles > 0 and component_id is not null").drop("n_shingles", "n_links"), "groups")
    row = F.struct("doc_id", "__text_key")
    first = found.where("doc_id = component_id").groupBy("component_id").agg(F.min(row).alias("first"))
    gone = found.join(first, "component_id").where(~row.eqNullSafe(F.col("first")))
    gone = gone.select(F.col("doc_id").alias("__id"), F.col("__text_key").alias("__key")).distinct()
    gone = keep(gone, "gone")
    identity = F.xxhash64("doc_id", "__text_key")
    keyed = with_possible(docs.withColumn("__text_key", text_key), identity, gone.select(F.xxhash64("__id", "__key").alias("key")))
    doubtful = keyed.where("__possible")
    same = doubtful.doc_id.eqNullSafe(gone["__id"]) & (doubtful["__text_key"] == gone["__key"])
    left = keyed.where("not __possible").unionByName(doubtful.join(gone.hint("merge"), same, "left_anti"))
    if found.where("doc_id = component_id").groupBy(row).count().where("count > 1").isEmpty():
        return left.select(*docs.columns)
    blank = F.coalesce(F.trim(F.regexp_replace("text", "[\\x09-\\x0D]", " ")), F.lit("")) == ""
    once = left.where(~blank & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id", "__text_key"])
    return once.unionByName(left.where(blank | F.col("doc_id").isNull())).select(*docs.columns)
