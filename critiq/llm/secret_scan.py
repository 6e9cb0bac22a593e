"""Secrets in texts: three pattern kinds and strings that do not compress.

Besides known formats, a long string near a word such as "credential" or "auth"
is reported when it is novel: zstandard, primed with a dictionary of common
identifiers and the text around the string, can hardly shrink it. Names and
ordinary values repeat parts of their surroundings; random keys do not. Strings made of
words are left out, as new words do not compress either. Strings
of any length are measured and reported whole.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from critiq.llm.arrow import with_text_columns

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")

#: Lower-case words that make a nearby string suspicious.
CONTEXT_WORDS = (
    "apikey", "api_key", "api-key", "auth", "bearer", "credential", "passphrase", "passw",
    "private", "pwd", "secret", "session", "signature", "token",
)
_CONTEXT = re.compile("|".join(CONTEXT_WORDS), re.I | re.A)
#: An equals sign ends a name before a value; after a value it is padding.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Characters before a string in which a context word counts.
REACH = 48
#: Characters on each side that prime the compressor.
AROUND = 2000
_RUN = re.compile(r"[A-Z]?[a-z]{3,}")
_VOWEL, _HARSH = re.compile("[aeiouy]"), re.compile("[b-df-hj-np-tv-xz]{6}")
#: Share of characters in words from which a string is a name or path, not a key.
WORDY = 0.7
#: Marginal compressed bytes per character from which a string is novel.
NOVELTY = 0.7

#: Common names in code and configuration; the compressor knows them beforehand.
IDENTIFIERS = (
    "access account address application authentication authorization authorized background backend base64 bearer boolean "
    "buffer callback certificate client collection component config configuration connection constructor container "
    "content context controller cookie credential credentials current customer database default description destination "
    "development directory document element enabled encoding encryption endpoint environment exception expected "
    "expires extension filename function generator getElementById handler header history identifier implementation "
    "import information initialize instance integer interface internal iterator keyword language library license "
    "listener localhost location manager maximum message metadata minimum module namespace notification number object "
    "operation option package parameter parent passphrase password permission position previous private production "
    "profile property protected protocol provider public publisher queue receiver reference register registry remote "
    "repository request resource response result return schedule schema secret security select sequence server service "
    "session settings signature source standard statement static status storage string structure subscription "
    "template temporary timeout timestamp token transaction transform undefined update username validate value variable "
    "version virtual warning window workspace "
)


def _sizes(extra: str, known: zstandard.ZstdCompressionDict) -> int:
    return len(zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False).compress(extra.encode()))


def novelty(text: str, start: int, end: int) -> float:
    """Marginal compressed bytes per character of ``text[start:end]``."""
    around = text[max(0, start - AROUND) : start] + " " + text[end : end + AROUND]
    primer = (IDENTIFIERS + around).encode()
    known = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return (_sizes(text[start:end], known) - _sizes("", known)) / (end - start)


def is_wordy(value: str) -> bool:
    """Whether a string is mostly words, as names and paths are, however new they are.

    Words are runs of small letters with vowels, but without six consonants in a row.
    """
    runs = (run for run in _RUN.findall(value) if _VOWEL.search(run) and not _HARSH.search(run))
    return sum(map(len, runs)) >= WORDY * len(value)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans as (kind, start, end) in code points, by start and then kind."""
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(word in low for word in CONTEXT_WORDS):
        taken, reached, known, word = sorted(span[1:] for span in found), 0, _CONTEXT.finditer(text), None
        at, ahead = 0, next(known, None)
        for m in _CANDIDATE.finditer(text):
            a, b = m.span()
            while ahead and ahead.end() <= a:
                word, ahead = ahead, next(known, None)
            while at < len(taken) and taken[at][0] < b:
                at, reached = at + 1, max(reached, taken[at][1])
            near = word and a - word.end() <= REACH and reached <= a
            if near and not is_wordy(text[a:b]) and novelty(text, a, b) >= NOVELTY:
                found.append(("novel", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan():
    def compute(column: pa.Array) -> list:
        rows = []
        for text in column.to_pylist():
            spans = find_secrets(text or "")
            base = [s for s in spans if s[0] != "novel"]
            kinds = [s[0] for s in spans]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            rows.append((*(kinds.count(k) for k in KINDS), digest, _joined(spans)))
        return list(zip(*rows)) if rows else [[]] * 6

    return compute


def secret_report(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Counts and spans of secrets per document, with ``columns`` of the input.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive;
    ``base_sha256`` is the digest of that list without the novel strings. Null
    texts count as empty and have no spans. Every input row gives a row.
    """
    fields = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return with_text_columns(docs, "text", columns or ["doc_id"], fields, _scan)
