"""Fill-in-the-middle rearrangement of texts.

A text is cut into prefix, middle and suffix at ends of units: a run of ASCII letters, or any
other single character. Each character belongs to a class (first letter of a run, letter inside
one, other), and a wavelet matrix over the classes says how often each occurs before any
position. The counts of the classes that begin a unit add up to the units begun there, so a
bisection over positions finds a cut without listing the units.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

INSIDE, FIRST, OTHER = range(3)
CLASS_BITS = 2
# What marks prefix, suffix and middle in an output.
MARKS = ("<P>", "<S>", "<M>")
ROWS_AT_ONCE = 256


def character_classes(text: str) -> np.ndarray:
    """The class of every code point of ``text``."""
    # One byte a code point; whatever is not ASCII becomes a question mark, which is no letter.
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    letter = (codes | 32) - np.uint8(97) < 26
    classes = np.where(letter, FIRST, OTHER).astype(np.uint8)
    classes[1:][letter[1:] & letter[:-1]] = INSIDE
    return classes


class WaveletMatrix:
    """Counts of small symbols before any position of a row of them.

    One row of bits per bit of the symbols, the highest first. After each row the symbols whose
    bit is 0 move before the others. Bits are packed by 64, with the ones before each pack.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.rows = []
        for bit in reversed(range(bits)):
            ones = (symbols & 1 << bit) != 0
            packed = np.packbits(ones, bitorder="little").tobytes()
            packs = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
            counts = np.bitwise_count(packs)
            before = np.cumsum(counts, dtype=np.int64) - counts
            self.rows.append((bit, packs.tolist(), before.tolist(),
                              len(ones) - int(np.count_nonzero(ones))))
            if bit:
                symbols = np.concatenate([symbols[~ones], symbols[ones]])

        self.starts = [self._follow(s, 0) for s in range(1 << bits)]

    def _follow(self, symbol: int, at: int) -> int:
        for bit, packs, before, zeros in self.rows:
            pack = at >> 6
            ones = before[pack] + (packs[pack] & (1 << (at & 63)) - 1).bit_count()
            at = zeros + ones if symbol >> bit & 1 else at - ones
        return at

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` occurs before position ``end``."""
        return self._follow(symbol, end) - self.starts[symbol]


def cut_points(text: str, first: int, second: int) -> tuple[int, int, int]:
    """``(n, a, b)``: the units of ``text``, and where two of its unit counts are reached.

    ``first`` and ``second`` are any numbers; their remainders by ``n + 1`` are the counts.
    """
    classes = WaveletMatrix(character_classes(text), CLASS_BITS)

    def begun(end: int) -> int:
        return classes.rank(FIRST, end) + classes.rank(OTHER, end)

    n = begun(len(text))
    cuts = sorted((first % (n + 1), second % (n + 1)))
    # The last position before which no more units have begun.
    a, b = (bisect_right(range(len(text) + 1), c, key=begun) - 1 for c in cuts)
    return n, a, b


def _pattern(marks) -> str:
    """Where an output is cut. A mark can't appear across a border between a mark and a text if
    the first character of each occurs in the marks nowhere else, and none begins another."""
    firsts = {m[:1] for m in marks}
    if (len(set(marks)) < 3 or not all(marks) or any(c in firsts for m in marks for c in m[1:])
            or any(m != o and o.startswith(m) for m in marks for o in marks)):
        raise ValueError(f"marks that texts can't be told from: {marks}")
    return "|".join(rf"\Q{m}\E" for m in marks)


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
              percent: int = 90, suffix_first_percent: int = 20, marks=MARKS) -> DataFrame:
    """``(id, n_units, form, prefix_chars, middle_chars, output)`` of every row of ``docs``.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle), the latter two with a mark before each part. ``percent`` of the
    texts are rearranged, ``suffix_first_percent`` of these as ``spm``. All draws come from a
    digest of ``seed`` and id, so reruns and repeated rows agree; a null id draws like an empty
    one. Null texts count as empty. Empty texts and those that hold a mark stay plain, and
    plain rows have null character counts. Texts are read whole; other columns are ignored.
    """
    pattern = _pattern(marks)
    prefix, suffix, middle = marks
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
                    .cast("binary"), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")

    text = F.coalesce(F.col(text_col), F.lit(""))
    form = (F.when((text == "") | text.rlike(pattern) | (draw(2) % 100 >= percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("id"), draw(0).alias("first"), draw(1).alias("second"),
                       form.alias("form"), text.alias("text"))

    def output(text: str, form: str, a: int, b: int) -> str:
        if form == "plain":
            return text
        parts = [prefix + text[:a], suffix + text[b:]]
        return "".join(parts if form == "psm" else parts[::-1]) + middle + text[a:b]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                first, second, forms, texts = (c.to_pylist() for c in part.columns[1:])
                cuts = [cut_points(*x) for x in zip(texts, first, second)]
                moved = [f != "plain" for f in forms]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([n for n, _, _ in cuts], pa.int64()), part.column(3),
                    pa.array([a if m else None for m, (_, a, _) in zip(moved, cuts)], pa.int64()),
                    pa.array([b - a if m else None for m, (_, a, b) in zip(moved, cuts)],
                             pa.int64()),
                    pa.array([output(t, f, a, b) for t, f, (_, a, b) in zip(texts, forms, cuts)],
                             pa.string())],
                    ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_units bigint, form string, prefix_chars bigint, "
                                "middle_chars bigint, output string")


def restore(output: Column, form: Column, marks=MARKS) -> Column:
    """The text that :func:`rearrange` gave ``output`` and ``form`` for."""
    parts = F.split(output, _pattern(marks))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
