"""Web archives (WARC) with a two-level capture index.

Tasks write their pages as separately compressed WARC records. Of records with
equal payloads one keeps the payload, the others are revisits that refer to it.

The index lists each capture under its URL with the host reversed
(``org,example)/path``), so the pages of a domain lie together. Its sorted lines are
cut into compressed blocks, and a sparse directory keeps the first key and the
place of every block. To find a URL, a task searches the directories by halving and
reads only the blocks that can hold it, then the records at the places found.

Files get a name that no other attempt of a task uses and are complete before the
index names them, so what a lost task wrote is never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm.storage import keep, open_folder

#: Bytes after which a task starts another archive file.
ARCHIVE_BYTES = 1 << 30
#: Captures in one compressed block of the index.
BLOCK_LINES = 3000
#: Bytes of an archive that are read by one task in order.
READ_BYTES = 64 << 20

_CAPTURE = "key string, archive string, offset long, length long"
_RECORD = (
    "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """A URL without scheme and login, its host reversed: ``org,example,www)/path?query``.

    Null gives an empty key.
    """
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#@]*@)?", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#:]*", 0))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat(reversed_host, F.lit(")"), F.substr(rest, F.length(host) + 1))
    return F.when(rest == "", F.lit("")).otherwise(key)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_name(record_id: str | None) -> str:
    return f"<urn:capture:{quote(record_id or '', safe='')}>"


def warc_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record of WARC 1.1: an HTTP response, without its payload if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_name(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _record_name(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(content)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple[tuple, bytes | None]:
    """What a record's headers say, as in ``read_records``, and the payload that it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda field: unquote(warc.get(field, "")[len("<urn:capture:") : -1]) or None
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"record {warc['WARC-Record-ID']} is damaged: its payload has another digest")
    size = int(_fields(http)["Content-Length"])
    known = name("WARC-Record-ID"), warc.get("WARC-Target-URI"), warc["WARC-Type"], name("WARC-Refers-To"), digest, size
    return known, None if revisit else payload


class _File:
    """A new file of the archive folder, written from start to end."""

    def __init__(self, folder: str, kind: str):
        store, root = open_folder(folder)
        self.name, self.size = f"{kind}-{uuid.uuid4().hex}", 0
        self.out = store.open_output_stream(f"{root}/{self.name}")

    def add(self, data: bytes) -> tuple[int, int]:
        """Append compressed ``data``; its place as (offset, length)."""
        packer = zlib.compressobj(6, wbits=31)
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        self.size += len(packed)
        return self.size - len(packed), len(packed)


def _read(file, offset: int, length: int) -> bytes:
    file.seek(offset)
    return zlib.decompress(file.read(length), wbits=31)


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, places = batch.slice(start, 500), []
                for record_id, url, payload, refers_to in zip(*(part[c].to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                    if file is None or file.size >= ARCHIVE_BYTES:
                        if file:
                            file.out.close()
                        file = _File(folder, "pages")
                    places.append((file.name, *file.add(warc_record(record_id, url, payload.encode(), refers_to, date))))
                columns = [part["key"], *map(pa.array, zip(*places))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "archive", "offset", "length"])
        if file:
            file.out.close()

    return run


def _write_index(folder: str):
    """Sorted captures to one index file with its directory; returns their keys' range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, lines, directory, last = None, [], [], None

        def close_block() -> None:
            place = file.add("\n".join(map(json.dumps, lines)).encode())
            directory.append((lines[0][0], *place))
            lines.clear()

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                file = file or _File(folder, "index")
                lines.append(line)
                last = line[0]
                if len(lines) == BLOCK_LINES:
                    close_block()
        if file:
            if lines:
                close_block()
            offset, length = file.add(json.dumps(directory).encode())
            file.out.close()
            row = {"first": [directory[0][0]], "last": [last], "index": [file.name], "offset": [offset], "length": [length]}
            yield pa.RecordBatch.from_pydict(row)

    return run


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> None:
    """Write pages as WARC files with their index into ``folder``, which must be new.

    ``pages`` has ``id``, ``url`` and ``payload`` (text, written as UTF-8; null is
    empty). Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is a response and the others revisit it. Rows that repeat its
    id too are responses of their own, as are rows without an id. ``captured`` is the
    date in the records, by default now.
    """
    spark = pages.sparkSession
    store, root = open_folder(folder)
    if store.get_file_info(f"{root}/index.json").type != pa.fs.FileType.NotFound:
        raise ValueError(f"{folder} already holds an archive")
    store.create_dir(root, recursive=True)
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("id", "url", F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    content = F.unhex(F.sha2("payload", 256)).alias("content")
    sums = keep(rows.where(F.octet_length("payload") >= least_bytes).select("id", content), "payloads")
    kept = sums.groupBy("content").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(kept, "content").where("id < refers_to").select("id", "content", "refers_to").distinct()
    # Pages are dealt out by id as well as content, so copies spread over the tasks.
    rows = rows.select("*", content).join(revisits.hint("merge"), ["id", "content"], "left")
    rows = rows.select(
        url_key(F.col("url")).alias("key"), "url", "payload", F.col("id").cast("string"), F.col("refers_to").cast("string")
    )
    captures = keep(rows.mapInArrow(_write_records(folder, date), _CAPTURE), "captures")
    ordered = captures.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
    parts = ordered.mapInArrow(_write_index(folder), "first string, last string, index string, offset long, length long")
    # One line for each partition of the sorted captures.
    top = sorted(tuple(row) for row in parts.collect())
    with store.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps(top).encode())


class _Index:
    """The directories of an archive, opened as they are needed."""

    def __init__(self, folder: str):
        self.store, self.root = open_folder(folder)
        with self.store.open_input_file(f"{self.root}/index.json") as file:
            self.parts = json.loads(file.read())
        self.lasts = [part[1] for part in self.parts]
        self.directory = lru_cache(maxsize=4)(self._directory)

    def _directory(self, at: int) -> tuple[list[str], list[list]]:
        _, _, name, offset, length = self.parts[at]
        with self.store.open_input_file(f"{self.root}/{name}") as file:
            blocks = json.loads(_read(file, offset, length))
        return [block[0] for block in blocks], blocks

    def blocks(self, key: str) -> Iterator[tuple[str, int, int]]:
        """The blocks that can hold ``key``, as (file, offset, length)."""
        at = bisect_left(self.lasts, key)
        while at < len(self.parts) and self.parts[at][0] <= key:
            firsts, blocks = self.directory(at)
            for _, offset, length in blocks[max(bisect_left(firsts, key) - 1, 0) : bisect_right(firsts, key)]:
                yield self.parts[at][2], offset, length
            at += 1


def _locate(folder: str):
    """Sorted keys to the index blocks to read, each with the keys wanted from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, index = ["index", "offset", "length", "keys"], None
        block, keys = None, []
        for batch in batches:
            index, found = index or _Index(folder), []
            for key in batch["key"].to_pylist():
                for place in index.blocks(key):
                    if place != block:
                        if keys:
                            found.append((*block, keys))
                        block, keys = place, []
                    keys.append(key)
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=names)
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*block, keys)], names=names)

    return run


def _scan_blocks(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for name, offset, length, keys in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(f"{root}/{name}") as file:
                    lines = map(json.loads, _read(file, offset, length).decode().split("\n"))
                wanted = set(keys)
                found = [line for line in lines if line[0] in wanted]
                if found:
                    columns = list(map(pa.array, zip(*found)))
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "archive", "offset", "length"])

    return run


def _dealt(places: DataFrame, *keys: Column | str) -> DataFrame:
    """Places in files dealt out to tasks in a set number.

    Spark would join partitions by the size of the places, which says nothing of what is read from them.
    """
    return places.repartition(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """The captures (``key``, ``archive``, ``offset``, ``length``) of the URLs in column ``url``.

    URLs that differ only in scheme, login or the host's case are the same. Repeated
    URLs count once; null finds the pages without a URL. Unknown ones find nothing.
    """
    keys = keep(urls.select(url_key(F.col("url")).alias("key")).distinct(), "keys")
    ordered = keys.repartitionByRange("key").sortWithinPartitions("key")
    blocks = ordered.mapInArrow(_locate(folder), "index string, offset long, length long, keys array<string>")
    return _dealt(blocks, "index", "offset").mapInArrow(_scan_blocks(folder), _CAPTURE)


def read_records(captures: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records at the places that ``find_captures`` gives.

    Returns ``record_id``, ``url`` (blanks in it are percent-encoded), ``record_type`` (response or revisit),
    ``refers_to``, ``payload_digest`` (SHA-1 in base32) and ``payload_bytes``, both of
    the full payload, and with ``payload`` the text itself, null for revisits. A
    payload that does not fit its digest raises ``ValueError``.
    """
    fields = _RECORD + (", payload string" if payload else "")
    names = [field.split()[0] for field in fields.split(", ")]
    kinds = [pa.int64() if name == "payload_bytes" else pa.string() for name in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name = file = None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for archive, offset, length in zip(*(batch[c].slice(start, 500).to_pylist() for c in ("archive", "offset", "length"))):
                    if archive != name:
                        name, file = archive, store.open_input_file(f"{root}/{archive}")
                    known, content = parse_record(_read(file, offset, length))
                    rows.append((*known, content)[: len(kinds)])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    ordered = _dealt(captures, "archive", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(run, fields)
