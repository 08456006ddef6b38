"""Near-duplicate texts by SimHash and multi-index hashing.

A text's fingerprint has 64 bits, one set where most of its word shingles' hashes have it
set. Fingerprints at most ``max_bits`` apart are linked. The search splits fingerprints into
segments and gives each segment a radius so that two fingerprints within ``max_bits`` must
come within the radius on one segment at least. Every fingerprint is stored under its exact
segments and looked up under every value within the radius, and each match is verified over
all 64 bits. No linked pair is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from docweave.llm.links import connected_components, lay_out, spanning_forest, written

SEGMENTS = 3
BLOCK_ROWS = 8192
PAIRS_AT_ONCE = 1 << 20
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of UTF-8 ``text``: A-Z lower-cased, words split at ASCII white space.

    Shingles count as often as they occur. Fewer words than a shingle make one shingle; no
    word gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans),
                         np.uint64, len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint bigint)`` of every row; a null text has no words."""
    def run(batches):
        for batch in batches:
            marks = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"",
                                 shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))],
                ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, fingerprint bigint")


def segment_masks(max_bits: int, segments: int = SEGMENTS) -> list[tuple[int, int, list[int]]]:
    """Per segment: its number, its bits, and the changes to look up (all within its radius).

    The radii plus one add up to ``max_bits + 1``, so two fingerprints that exceed the radius
    on every segment differ in more than ``max_bits`` bits.
    """
    out = []
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = (max_bits + 1) // segments - 1 + (i < (max_bits + 1) % segments)
        if radius < 0:
            continue
        flips = [sum(1 << b for b in bits) for r in range(radius + 1)
                 for bits in combinations(range(low, high), r)]
        out.append((i, (1 << high) - (1 << low), flips))
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    The links are a spanning forest of each slice of matches, not all pairs.
    """
    masks = segment_masks(max_bits)

    def keyed(changes):
        return marks.select("fingerprint", F.explode(F.array(*[
            F.struct(F.lit(i).alias("segment"),
                     F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("value"),
                     F.array(*[F.lit(_signed(c)) for c in changes(flips)]).alias("flips"))
            for i, mask, flips in masks])).alias("s")).select(
                "fingerprint", "s.segment", F.explode("s.flips").alias("flip"), "s.value").select(
                "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint")

    def run(batches):
        held = None  # members of the group that the last batch ended in
        for batch in batches:
            cols = [batch.column(c).to_numpy() for c in ("segment", "value", "block", "is_query",
                                                         "fingerprint")]
            if held is not None:
                cols = [np.concatenate([h, c]) for h, c in zip(held, cols)]
            segment, value, block, is_query, mark = cols
            if not len(mark):
                continue
            new = np.ones(len(mark), bool)
            new[1:] = ((segment[1:] != segment[:-1]) | (value[1:] != value[:-1])
                       | (block[1:] != block[:-1]))
            first = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            members = np.add.reduceat(1 - is_query, first)
            asks = np.flatnonzero(is_query & (members[group] > 0))
            for a, b in _matches(asks, first[group[asks]], members[group[asks]], mark, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            last = slice(first[-1], first[-1] + members[-1])
            held = [c[last] for c in cols]

    rows = lay_out(keyed(lambda flips: [0]), keyed(lambda flips: flips), ["segment", "value"],
                   "fingerprint", BLOCK_ROWS)
    return rows.mapInArrow(run, "a bigint, b bigint")


def _matches(asks, starts, counts, mark, max_bits):
    """Verified links of the queries ``asks``, slice by slice, each reduced to a forest."""
    ends = np.cumsum(counts)
    at = 0
    while at < len(asks):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        n = counts[at:to]
        query = np.repeat(asks[at:to], n)
        offset = np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
        a, b = mark[query], mark[np.repeat(starts[at:to], n) + offset]
        near = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits)
        a, b = spanning_forest(a[near], b[near])
        if len(a):
            yield a, b
        at = to


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, itself included. Texts without
    words share the fingerprint zero and are linked like any other. Repeated rows are equal
    texts, hence linked. An empty table gives an empty result; other columns are ignored.
    """
    marks = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = written(marks.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    groups = connected_components(fingerprint_links(classes, max_bits))
    named = (classes.join(groups, F.col("fingerprint") == F.col("id"), "left")
             .select("fingerprint", "first_id",
                     F.coalesce("component_id", "fingerprint").alias("group")))
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (marks.join(named.join(least, "group").drop("group", "first_id"), "fingerprint")
            .select("id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near-duplicates.

    Rows that repeat an id stay or go together.
    """
    copies = written(near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
                     .where("id <> component_id").select(F.col("id").alias(id_col)), "copies")
    return docs.join(copies, id_col, "left_anti")
