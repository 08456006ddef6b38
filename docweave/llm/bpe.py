"""Byte-level BPE encoding and decoding of text columns.

Each word keeps a contiguous row of its parts and one of the ranks of adjacent parts. The
lowest rank is merged, one boundary goes, and the two neighbouring ranks are looked up anew,
until no pair has a rank. Words of equal length are processed together as matrices. Words
repeat, so a task remembers the ones it has seen, up to :data:`REMEMBERED`.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

NO_RANK = np.int32(2**31 - 1)
SHORT_WORD = 128
REMEMBERED = 200_000
ROWS_AT_ONCE = 1000
CHARS_AT_ONCE = 2_000_000

# The published pattern of byte-level BPE vocabularies, with white space as Unicode has it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts of ASCII and Latin letters alone, which the faster engine can split.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
PLAIN_TEXT = re.compile(rf"[\n\x20-\x7e{LATIN}]*")
PLAIN_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^ \n{LATIN}0-9]+"
                         r"|[ \n]+(?![^ \n])|[ \n]+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable Latin-1 itself, others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """A vocabulary file's tokens as bytes, its merges by rank, and its special tokens."""
    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a ``tokenizers`` JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in special}
        texts |= {i: t.encode() for t, i in special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        return cls([texts.get(i, b"") for i in range(max(texts) + 1)],
                   np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])],
                            np.int32),
                   pairs[order], order.astype(np.int32),
                   np.array([vocab[a + b] for a, b in merges], np.int32), special)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_RANK)


class Encoder:
    """Encodes texts with a :class:`Vocabulary`, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, bytes] = {}
        self.special = (re.compile("(" + "|".join(
            re.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True)) + ")")
            if vocabulary.special else None)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its token ids as consecutive 32-bit integers."""
        out, at = [], 0
        while at < len(texts):
            part, chars = [], 0
            while at < len(texts) and (not part or chars < CHARS_AT_ONCE):
                part.append(self._split(texts[at]))
                chars += len(texts[at])
                at += 1
            if len(self.words) > REMEMBERED:
                self.words = {}
            self._learn(set().union(*part) - self.words.keys())
            out += [b"".join(map(self.words.__getitem__, words)) for words in part]
        return out

    def _split(self, text: str) -> list[str]:
        """The words that merges never cross, and special tokens."""
        if not self.special or not self.special.search(text):
            return self._cut(text)
        out = []
        for i, piece in enumerate(self.special.split(text)):
            out += [piece] if i % 2 else self._cut(piece)
        return out

    @staticmethod
    def _cut(text: str) -> list[str]:
        return (PLAIN_WORDS if PLAIN_TEXT.fullmatch(text) else WORDS).findall(text)

    def _learn(self, words: set[str]) -> None:
        special = self.vocabulary.special
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault(len(word.encode()), []).append(word)
        for size, group in by_size.items():
            raw = [w.encode() for w in group]
            self.words.update(zip(group, self._merge(raw, size) if size <= SHORT_WORD
                                  else map(self._merge_long, raw)))
        for token in words & special.keys():
            self.words[token] = np.int32(special[token]).tobytes()

    def _merge(self, words: list[bytes], size: int) -> list[bytes]:
        vocabulary, out = self.vocabulary, [b""] * len(words)
        parts = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8).reshape(-1, size)]
        ranks = vocabulary.ranks(parts[:, :-1], parts[:, 1:])
        row = np.arange(len(words))
        while len(row):
            width = parts.shape[1]
            if width > 1:
                at = np.argmin(ranks, axis=1)
                best = ranks[np.arange(len(row)), at]
                done = best == NO_RANK
            else:
                done = np.ones(len(row), bool)
            if done.any():
                ids = np.ascontiguousarray(parts[done]).view(f"V{4 * width}").ravel()
                for i, x in zip(row[done].tolist(), ids.tolist()):
                    out[i] = x
                if done.all():
                    break
                row, parts, ranks, at, best = (x[~done] for x in (row, parts, ranks, at, best))
            n = np.arange(len(row))
            parts[n, at] = vocabulary.merged[best]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(len(row), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(row), width - 2)
            for left in (at - 1, at):
                k = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[k, left[k]] = vocabulary.ranks(parts[k, left[k]], parts[k, left[k] + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges with a heap of ranks, for words too long to scan repeatedly."""
        vocabulary = self.vocabulary
        parts = vocabulary.byte_ids[np.frombuffer(word, np.uint8)]
        first = vocabulary.ranks(parts[:-1], parts[1:])
        heap = [(int(r), int(i)) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)
        ids, ranks = parts.tolist(), first.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks.append(int(NO_RANK))
        known = dict(zip(vocabulary.pairs.tolist(), vocabulary.pair_ranks.tolist()))
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            j = after[i]
            ids[i], ids[j], ranks[j], after[i] = int(vocabulary.merged[rank]), -1, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0:
                    right = after[k]
                    ranks[k] = (known.get((ids[k] << 32) | ids[right], int(NO_RANK))
                                if right < len(ids) else int(NO_RANK))
                    if ranks[k] != NO_RANK:
                        heapq.heappush(heap, (ranks[k], k))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()


def _slices(batches):
    """The batches in parts of :data:`ROWS_AT_ONCE` rows, to hold few texts in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
           ids_col: str = "ids") -> DataFrame:
    """``df`` with the texts of ``text_col`` replaced by ``ids_col``, their token ids.

    The ids are those of the ``tokenizers`` library without added special tokens, truncation
    or padding; special tokens spelled out in a text are recognised. A null text counts as
    empty and gives no ids. Texts are encoded whole. An existing ``ids_col`` is replaced.
    """
    # A worker keeps the broadcast encoder, and so the words it remembers, between tasks.
    shared = df.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    others = [c for c in df.columns if c not in (text_col, ids_col)]

    def run(batches):
        encoder = shared.value
        for batch in _slices(batches):
            found = encoder.encode([t or "" for t in batch.column(len(others)).to_pylist()])
            ends = np.cumsum([0, *[len(x) // 4 for x in found]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*others, ids_col])

    narrow = df.select(*others, text_col)
    schema = narrow.select(*others, F.array().cast("array<int>").alias(ids_col)).schema
    return narrow.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids",
           text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """``df`` with the token ids of ``ids_col`` replaced by ``text_col``, their text.

    Special tokens are kept; bytes that are no UTF-8 become U+FFFD. Null ids give a null text.
    An existing ``text_col`` is replaced. With ``keep_ids`` the ids stay, before the text, without
    a second copy of them on the way to Python.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in df.columns if c not in (text_col, ids_col)]
    kept = [*others, ids_col] if keep_ids else others

    def run(batches):
        token = shared.value.token_bytes.__getitem__
        for batch in _slices(batches):
            texts = [b"".join(map(token, x.values.to_pylist())).decode("utf-8", "replace")
                     if x.is_valid else None for x in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(texts, pa.string())], [*kept, text_col])

    narrow = df.select(*others, ids_col)
    schema = narrow.select(*kept, F.lit(None).cast("string").alias(text_col)).schema
    return narrow.mapInArrow(run, schema)
