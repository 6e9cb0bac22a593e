"""Byte-level BPE encoding that reuses content-defined chunks.

A rolling hash over the last words decides where a text is cut, so passages that
texts share give the same chunks wherever they stand. A task encodes each chunk
once. Where two chunks meet, the words around the cut are encoded together; if
that disagrees with the chunks' own ids, both chunks are joined and encoded anew
until the ids on both sides agree.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from critiq.llm.arrow import with_text_columns
from critiq.llm.vocab import ByteLevelEncoding, load_byte_bpe
from critiq.llm.words import TextBatch

#: Words under the rolling hash, and average words in a chunk.
ROLL = 4
CHUNK_WORDS = 192
#: Characters of chunks that a task remembers.
REMEMBER = 8_000_000

_FIRST_WORD = re.compile(r"\s*\S+")
_LAST_WORD = re.compile(r"\s*\S+\s*\Z")


@dataclass
class Chunk:
    text: str
    #: Token ids in four bytes each; lists of ids would take nine times as much.
    ids: np.ndarray
    #: The outermost words with their numbers of ids, or None if they cannot be told apart.
    head: tuple[str, int] | None = None
    tail: tuple[str, int] | None = None


class ChunkEncoder:
    """Encodes texts from remembered chunks, exactly as a whole."""

    def __init__(self, encoding: ByteLevelEncoding):
        self.encoding = encoding
        self.known: dict[str, Chunk] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self.held = self.encoded = 0

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.ids(text, special=True).view(np.int32)

    def _chunk(self, text: str) -> Chunk:
        ids = self._encode(text)
        self.encoded += 1
        chunk = Chunk(text, ids)
        first = _FIRST_WORD.match(text)
        last = text[-200:] if len(text) > 200 else text
        last = _LAST_WORD.search(last, max(0, last.rstrip().rfind(" ")))
        if first:
            part = self._encode(first[0])
            if np.array_equal(ids[: len(part)], part):
                chunk.head = first[0], len(part)
        if last:
            part = self._encode(last[0])
            if np.array_equal(ids[-len(part) :], part):
                chunk.tail = last[0], len(part)
        return chunk

    def _remembered(self, text: str) -> Chunk:
        chunk = self.known.get(text)
        if chunk is None:
            if self.held > REMEMBER:
                self.known.clear()
                self.held = 0
            chunk = self.known[text] = self._chunk(text)
            self.held += len(text)
        return chunk

    def _agree(self, left: Chunk, right: Chunk) -> bool:
        if not left.tail or not right.head:
            return False
        key = left.tail[0], right.head[0]
        if key not in self.joins:
            if len(self.joins) > 20_000:
                self.joins.clear()
            apart = np.concatenate([left.ids[-left.tail[1] :], right.ids[: right.head[1]]])
            self.joins[key] = np.array_equal(self._encode(key[0] + key[1]), apart)
        return self.joins[key]

    def encode(self, parts: list[str]) -> np.ndarray:
        """Ids of the text that ``parts`` make up."""
        done: list[Chunk] = []
        for part in parts:
            chunk = self._remembered(part)
            while done and not self._agree(done[-1], chunk):
                chunk = self._chunk(done.pop().text + chunk.text)
            done.append(chunk)
        return np.concatenate([np.zeros(0, np.int32), *[chunk.ids for chunk in done]])


def cut_texts(column: pa.Array) -> list[list[str]]:
    """Each text cut before white space, where the words before it say so."""
    batch = TextBatch(column)
    first, value = batch.windows(ROLL)
    cut = batch.word_end[first[value % np.uint64(CHUNK_WORDS) == 0] + ROLL - 1]
    at = np.searchsorted(cut, batch.text_at, side="right")
    raw, out = batch.data.tobytes(), []
    for i in range(batch.size):
        a, b = int(batch.text_at[i]), int(batch.text_at[i + 1])
        inner = [c for c in cut[at[i] : at[i + 1]].tolist() if a < c < b]
        edges = [a, *inner, b]
        out.append([raw[x:y].decode() for x, y in zip(edges, edges[1:])] if b > a else [])
    return out


def _round_trip(tokenizer: str):
    def start():
        encoding = load_byte_bpe(tokenizer)
        encoder = ChunkEncoder(encoding)
        decimal = [str(i) for i in range(encoding.n_vocab)]

        def compute(column: pa.Array) -> list:
            sizes, digests, decoded = [], [], []
            for parts in cut_texts(column):
                ids = encoder.encode(parts).tolist()
                sizes.append(len(ids))
                digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text = encoding.decode_bytes(ids).decode("utf-8", errors="replace")
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            return [sizes, digests, decoded]

        return compute

    return start


def encode_texts(docs: DataFrame, tokenizer: str, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of the input and the token ids (``ids``) of each text."""

    def start():
        encoder = ChunkEncoder(load_byte_bpe(tokenizer))
        return lambda column: [[encoder.encode(parts) for parts in cut_texts(column)]]

    return with_text_columns(docs, "text", columns or ["doc_id"], "ids array<int>", start)


def decode_ids(rows: DataFrame, tokenizer: str, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of the input and the ``text`` that its ``ids`` stand for."""
    columns = [c for c in columns or ["doc_id"] if c != "text"]
    source = rows.select(*columns, "ids")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches):
        encoding = load_byte_bpe(tokenizer)
        for batch in batches:
            texts = [encoding.decode(ids) for ids in batch.column(len(columns)).fill_null([]).to_pylist()]
            kept = [batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=[*columns, "text"])

    return source.mapInArrow(run, f"{kinds}, text string" if kinds else "text string")


def round_trip_digests(docs: DataFrame, tokenizer: str, columns: list[str] | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the UTF-8 text that the ids decode to. Strings of special tokens in a
    text become those tokens. Null texts count as empty: no tokens, and the
    digests of empty strings. Every input row gives a row.
    """
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_text_columns(docs, "text", columns or ["doc_id"], fields, _round_trip(tokenizer))
