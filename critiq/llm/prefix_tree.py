"""The prefix tree of conversations, built from bitmaps over conversation ids.

Conversations are cut into shards by ranges of their ids. A shard holds, for each
position and turn, the set of its conversations with that turn there, as the bits
of one integer. Going down from the root, a child's members are its parent's
members that are also in the set of the next position and turn; those with no
turn left end at the parent. Each shard thus lists its nodes with their numbers of
members and the ids that end there.

Nodes with the same turns are then merged by a digest of these turns. The shard
with a node's smallest member owns it, so sums over subtrees are taken within
shards and added up. A prefix that very many conversations share has one row for each shard,
not one for each conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.storage import keep

#: A shard is closed at this many conversations or turns; a longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 65_536

_NODES = (
    "shard long, node int, parent int, prefix binary, depth int, bytes long, members long, first long, ended long, ends string"
)
_OWNED = (
    "shard long, node int, parent int, prefix binary, depth int, conv_id long,"
    " owned boolean, n_convs long, childless boolean, saved long, ends_sha256 string"
)
_SUMS = (
    "prefix binary, depth int, conv_id long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


_KINDS = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    schema = pa.schema([(name, _KINDS[kind]) for name, kind in (field.split() for field in fields.split(","))])
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _positions(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def shard_tree(ids: list[int], paths: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of a few conversations, parents before their children.

    ``ids`` ascend; ``paths`` has each one's turns as (digest, bytes of text).
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        for depth, (turn, _) in enumerate(path):
            postings[depth, turn] |= 1 << i
        ending[len(path)] |= 1 << i
    stack, node = [(-1, (1 << len(ids)) - 1, 0, b"", 0)], 0
    while stack:
        parent, members, depth, prefix, size = stack.pop()
        ended = members & ending[depth] if depth in ending else 0
        first = ids[next(_positions(members))]
        ends = ",".join(str(ids[i]) for i in _positions(ended)) if ended else None
        yield ids[0], node, parent, prefix, depth, size, members.bit_count(), first, ended.bit_count(), ends
        rest = members ^ ended
        while rest:
            turn, size = paths[next(_positions(rest))][depth]
            child = members & postings[depth, turn]
            below = hashlib.blake2b(prefix + turn, digest_size=16).digest()
            stack.append((node, child, depth + 1, below, size))
            rest ^= child
        node += 1


def _cut_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv_id, turn, bytes), sorted by conversation, to the nodes of their shards."""
    ids, paths, turns = [], [], 0
    for batch in batches:
        for conv_id, turn, size in zip(*(column.to_pylist() for column in batch.columns)):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                    yield _batch(list(shard_tree(ids, paths)), _NODES)
                    ids, paths, turns = [], [], 0
                ids.append(conv_id)
                paths.append([])
            if turn is not None:
                paths[-1].append((turn, size))
                turns += 1
    if ids:
        yield _batch(list(shard_tree(ids, paths)), _NODES)


class _Merged:
    """One node over all shards, which arrive in the order of their conversations."""

    def __init__(self, row: tuple):
        self.owner, self.conv_id = row, row[7]
        self.members = self.ended = 0
        self.digest = hashlib.sha256()

    def add(self, row: tuple) -> None:
        if row[9] is not None:
            self.digest.update((("," if self.ended else "") + row[9]).encode())
        self.members += row[6]
        self.ended += row[8]

    def total(self) -> tuple:
        saved = (self.members - 1) * self.owner[5]
        return *self.owner[:5], self.conv_id, True, self.members, self.members == self.ended, saved, self.digest.hexdigest()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shard nodes, sorted by prefix and smallest member, each with its owner's totals or none."""
    merged = None
    for batch in batches:
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if merged is None or row[3] != merged.owner[3]:
                if merged:
                    out.append(merged.total())
                merged = _Merged(row)
            else:
                out.append((*row[:5], merged.conv_id, False, 0, False, 0, None))
            merged.add(row)
        yield _batch(out, _OWNED)
    if merged:
        yield _batch([merged.total()], _OWNED)


def _sum_subtrees(shard: pa.Table) -> pa.Table:
    """Children, leaves and savings of every node, as far as the shard owns what is below it."""
    rows = sorted(zip(*(shard[name].to_pylist() for name in shard.column_names)), key=lambda row: row[1])
    children, leaves, saved = [0] * len(rows), [int(row[8]) for row in rows], [row[9] for row in rows]
    for row in reversed(rows):
        node, parent = row[1], row[2]
        if parent >= 0:
            children[parent] += row[6]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    out = [
        (row[3], row[4], row[5], rows[row[2]][5] if row[2] >= 0 else None, row[7], children[i], leaves[i], saved[i], row[10])
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_batches([_batch(out, _SUMS)])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``; a null
    role or text counts as empty. Turns follow ``turn``, null first; equal ones,
    repeated rows included, all stay, in an order that depends on their contents only. ``conversations`` lists
    further ``conv_id``, for those without turns. Rows without ``conv_id`` take no
    part, and without conversations there are no nodes.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens`` (bytes of text that a shared prefix saves in its subtree) and
    ``ends_sha256``, the digest of the ids of conversations that end at the node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, 16)
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.col("turn").alias("at"), digest.alias("turn"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        missing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("at", "turn", "bytes")]
        rows = rows.unionByName(conversations.select(conv_id, *missing))
    rows = keep(rows.where("conv_id is not null"), "turns")
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "at", "turn")
    nodes = ordered.select("conv_id", "turn", "bytes").mapInArrow(_cut_shards, _NODES)
    merged = nodes.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(_merge, _OWNED)
    sums = merged.groupBy("shard").applyInArrow(_sum_subtrees, _SUMS)
    same = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id")]
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return sums.groupBy("prefix").agg(*same, *added, F.max("ends_sha256").alias("ends_sha256")).drop("prefix")
