"""Loading of public tokenizer files; each Python process loads a file once."""

from __future__ import annotations

import base64
import functools
import json
import os
import re

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of blanks of this length are encoded apart: the pattern engine gives up on a million.
LONG_RUN = 100_000
_LONG_RUNS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


class ByteLevelEncoding(tiktoken.Encoding):
    """A byte-level BPE that takes texts with blank runs of any length."""

    def __init__(self, name: str, ranks: dict[bytes, int], special: dict[str, int]):
        super().__init__(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.ranks = ranks

    @functools.cached_property
    def _undivided(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(f"{self.name}-undivided", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str, special: bool = False) -> np.ndarray:
        """Token ids of ``text``; with ``special``, strings of special tokens become these."""
        encode = functools.partial(self.encode_to_numpy, allowed_special="all" if special else set(), disallowed_special=())
        if len(text) < LONG_RUN:
            return encode(text)
        parts, at, marks = [], 0, tuple(self.special_tokens_set) if special else ()
        for run in _LONG_RUNS.finditer(text):
            # A run is one piece, but its last blank goes with a word that follows.
            end = run.end() - (run.end() < len(text) and not text.startswith(marks, run.end()))
            parts += [encode(text[at : run.start()]), self._undivided.encode_to_numpy(text[run.start() : end])]
            at = end
        return np.concatenate([*parts, encode(text[at:])])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteLevelEncoding:
    """A byte-level encoding from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ByteLevelEncoding(os.path.basename(path), ranks, {})


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for single bytes in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@functools.lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteLevelEncoding:
    """A byte-level BPE ``tokenizers`` file as an encoding with the same ids.

    The ids of merged tokens must grow in merge order, as they do in all
    vocabularies that were written as they were learned.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path}: not a plain byte-level tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: token ids do not follow the merge order")
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
    return ByteLevelEncoding(os.path.basename(path), ranks, special)


@functools.lru_cache(maxsize=2)
def load_counter(path: str, words_apart: bool):
    """A function from texts to token counts, for ``.json`` and ``.model`` files.

    With ``words_apart``, no token of the tokenizer may hold or depend on white
    space. Each distinct word is then encoded once and looked up afterwards.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def sizes(texts: list[str]) -> list[int]:
            return [len(ids) for ids in model.encode(texts, num_threads=1)]
    else:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def sizes(texts: list[str]) -> list[int]:
            return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        if words_apart:
            mark = tokenizer.encode(WordCounter.MARK, add_special_tokens=False).ids
            if len(mark) == 1:
                return WordCounter(sizes, lambda text: tokenizer.encode(text, add_special_tokens=False).ids, mark[0])

    return WordCounter(sizes) if words_apart else sizes


class WordCounter:
    """Token counts of texts as sums over their words, remembered by word.

    New words are encoded as one text with a one-token mark between them, which
    costs less than a call for each; words that hold the mark are encoded alone.
    """

    LIMIT = 1_500_000
    MARK = "\x01"
    _SPACE = re.compile("[\t\n\v\f\r]")

    def __init__(self, sizes, ids=None, mark: int | None = None):
        self.sizes, self.ids, self.mark = sizes, ids, mark
        self.known = {"": 0}

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if self.ids is None or self.MARK in w]
        self.known.update(zip(alone, self.sizes(alone)))
        if len(alone) < len(words):
            words = [w for w in words if self.MARK not in w]
            ids = np.array(self.ids(f" {self.MARK} ".join(words) + f" {self.MARK}"))
            at = np.flatnonzero(ids == self.mark)
            self.known.update(zip(words, (np.diff(at, prepend=-1) - 1).tolist(), strict=True))

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self._SPACE.sub(" ", text).split(" ") for text in texts]
        if len(self.known) > self.LIMIT:
            self.known = {"": 0}
        new = list({word for words in split for word in words if word not in self.known})
        if new:
            self._learn(new)
        return [sum(map(self.known.__getitem__, words)) for words in split]
