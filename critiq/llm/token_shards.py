"""Token sequences written in training order to shards of fixed-size records.

Each task joins its texts, with an end token after each, and cuts the stream into
sequences of equal length; only a task's last one may be shorter. A keyed permutation gives each of
the N sequences its own slot from 0 to N - 1: a Feistel network over the next
power of four, walked on until the value falls below N. Slots are cut into shards
by range, and a task writes whole shards, so a trainer reads sequentially and
finds slot s at record s mod ``per_shard`` of shard s div ``per_shard``.

A shard is a file of little-endian 16-bit records: the number of tokens, then the
tokens, padded with zeros. It gets its name once it is complete; a repeated task
or a resumed run leaves finished shards as they are. The sequences and a manifest
of input and settings stay beside the shards. A resumed run takes the sequences
from there, as cutting the texts anew could give others, and a folder with another
manifest is refused.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.llm.storage import folder_uri, keep, open_folder
from critiq.llm.vocab import load_ranks
from critiq.llm.words import mix

ROUNDS = 6


def slots(index: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Each index below ``total`` at its place in the seeded order."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for turn in range(ROUNDS):
            key = np.uint64((seed * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % (1 << 64))
            left, right = right, left ^ (mix(mix(right + np.uint64(1)) ^ key) & mask)
        return (left << shift) | right

    out = once(index.astype(np.uint64))
    while (out >= total).any():
        out = np.where(out >= total, once(out), out)
    return out.astype(np.int64)


def _slot_column(index: Column, total: int, seed: int) -> Column:
    @F.arrow_udf("long")
    def place(values: pa.Array) -> pa.Array:
        return pa.array(slots(values.to_numpy(zero_copy_only=False), total, seed))

    return place(index)


@F.arrow_udf(T.BinaryType())
def _packed(tokens: pa.Array) -> pa.Array:
    """Compressed sequences; the shuffle's own codec gains little on them."""
    pack = zstandard.ZstdCompressor(level=3)
    return pa.array([pack.compress(t) for t in tokens.to_pylist()], pa.binary())


def token_sequences(docs: DataFrame, ranks: str, length: int) -> DataFrame:
    """The texts as full sequences of ``length`` tokens (``tokens``, 16-bit).

    ``doc_ids`` lists the documents with tokens in the sequence, in order. The
    end token is the first id after the vocabulary.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks)
        rest, rest_ids = np.zeros(0, "<u2"), []

        def rows(cut: list) -> pa.RecordBatch:
            ids, tokens = zip(*cut)
            columns = [pa.array(ids), pa.array([len(t) for t in tokens], pa.int32()), pa.array([t.tobytes() for t in tokens], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "n_tokens", "tokens"])

        for batch in batches:
            for k in range(0, len(batch), 500):
                cut = []
                for doc_id, text in zip(*(batch.column(c).slice(k, 500).to_pylist() for c in (0, 1))):
                    ids = encoding.ids(text)
                    if not len(ids):
                        continue
                    rest = np.concatenate([rest, ids.astype("<u2"), [np.uint16(encoding.n_vocab)]])
                    rest_ids = [*rest_ids, doc_id]
                    full = len(rest) // length
                    for number in range(full):
                        cut.append((rest_ids if number == 0 else [doc_id], rest[number * length : (number + 1) * length]))
                    if full:
                        rest = rest[full * length :]
                        rest_ids = [doc_id] if len(rest) else []
                if cut:
                    yield rows(cut)
        if len(rest):
            yield rows([(rest_ids, rest)])

    return source.mapInArrow(run, f"doc_ids array<{id_type}>, n_tokens int, tokens binary")


def _contents(docs: DataFrame, ranks: str) -> dict[str, str]:
    """What decides the sequences: the texts in any order, and the vocabulary."""
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).cast("decimal(20,0)")
    count, total = docs.agg(F.count("*"), F.sum(row)).first()
    with open(ranks, "rb") as f:
        vocabulary = hashlib.sha256(f.read()).hexdigest()
    return {"texts": f"{count}:{total}", "ids": docs.schema["doc_id"].dataType.simpleString(), "vocabulary": vocabulary}


def _staged(docs: DataFrame, ranks: str, folder: str, length: int, settings: dict[str, int]) -> DataFrame:
    """The folder's sequences with their places ``__at``, cut if it has none yet."""
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    name, wanted = f"{root}/manifest.json", {**settings, "length": length, **_contents(docs, ranks)}
    fresh = token_sequences(docs, ranks, length).withColumn("__at", F.monotonically_increasing_id())
    if store.get_file_info(name).type == pyarrow.fs.FileType.File:
        with store.open_input_file(name) as f:
            found = json.loads(f.read())
        place = found.pop("sequences")
        if found != wanted:
            changed = sorted(k for k in wanted if found.get(k) != wanted[k])
            raise ValueError(f"{folder} holds shards of another run; different: {', '.join(changed)}")
    else:
        if any(f.base_name.startswith("shard-") for f in store.get_file_info(pyarrow.fs.FileSelector(root))):
            raise ValueError(f"{folder} holds shards without a manifest")
        place = f"sequences-{uuid.uuid4().hex}"
        out = fresh.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", 6)
        out.parquet(f"{folder_uri(folder)}/{place}")
        draft = f"{root}/.draft-{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as f:
            f.write(json.dumps({**wanted, "sequences": place}).encode())
        store.move(draft, name)
    return docs.sparkSession.read.schema(fresh.schema).parquet(f"{folder_uri(folder)}/{place}")


def _write_shard(folder: str, shard: int, sizes: list[int], tokens: list[bytes], length: int) -> None:
    store, root = open_folder(folder)
    name, stride = f"{root}/shard-{shard:08d}.bin", 2 * (length + 1)
    if store.get_file_info(name).size == stride * len(sizes):
        return
    draft = f"{root}/.draft-{shard:08d}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for size, piece in zip(sizes, tokens):
            out.write((size.to_bytes(2, "little") + zstandard.decompress(piece)).ljust(stride, b"\0"))
    store.move(draft, name)


def _writer(folder: str, length: int, per_shard: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, sizes, tokens = None, [], []
        for batch in batches:
            for slot, size, piece in zip(*(batch.column(c).to_pylist() for c in ("slot", "n_tokens", "tokens"))):
                if slot // per_shard != shard:
                    if sizes:
                        _write_shard(folder, shard, sizes, tokens, length)
                    shard, sizes, tokens = slot // per_shard, [], []
                sizes.append(size)
                tokens.append(piece)
            yield batch.drop_columns(["tokens"])
        if sizes:
            _write_shard(folder, shard, sizes, tokens, length)

    return run


def write_shards(
    docs: DataFrame, ranks: str, folder: str, length: int = 1024, per_shard: int = 4096, seed: int = 0
) -> DataFrame:
    """Write all texts as shuffled token sequences below ``folder``.

    ``ranks`` is a vocabulary of fewer than 65,536 tokens. Returns the index:
    ``slot``, ``shard``, ``doc_ids`` (documents with tokens in the sequence) and
    ``n_tokens``. Null and empty texts have no tokens and appear nowhere. Rows with
    equal ids are texts of their own. Without sequences, no shard is written. A
    folder with shards of other texts or settings raises ``ValueError``.
    """
    staged = _staged(docs, ranks, folder, length, {"per_shard": per_shard, "seed": seed})
    task = F.shiftright("__at", 33).alias("__task")
    counts = keep(staged.groupBy(task).agg(F.count("*").alias("n"), F.min("__at").alias("__from")), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = F.coalesce(F.sum("n").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("__task", "__from", before.alias("__before"))
    index = F.col("__before") + F.col("__at") - F.col("__from")
    placed = staged.withColumn("__task", task).join(F.broadcast(counts), "__task")  # a row for each task
    placed = placed.withColumn("slot", _slot_column(index, total, seed)).withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    shards = max(1, -(-total // per_shard))
    ordered = placed.select("slot", "shard", "doc_ids", "n_tokens", _packed("tokens").alias("tokens"))
    # A task writes a range of shards, so a large corpus needs no partition for each.
    tasks = min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    task = F.floor(F.col("shard").cast("long") * tasks / shards).cast("int")
    ordered = ordered.repartitionById(tasks, task).sortWithinPartitions("slot")
    kind = staged.schema["doc_ids"].dataType.simpleString()
    written = ordered.mapInArrow(_writer(folder, length, per_shard), f"slot long, shard int, doc_ids {kind}, n_tokens int")
    return keep(written, "index")


def read_shard(folder: str, shard: int, length: int = 1024, start: int = 0) -> list[np.ndarray]:
    """The token sequences of one shard, from record ``start`` on."""
    store, root = open_folder(folder)
    with store.open_input_file(f"{root}/shard-{shard:08d}.bin") as f:
        f.seek(start * 2 * (length + 1))
        rows = np.frombuffer(f.read(), "<u2").reshape(-1, length + 1)
    return [row[1 : 1 + row[0]] for row in rows]
