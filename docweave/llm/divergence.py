"""How far the word use of a corpus' sources lies apart, language by language.

Terms get a price in every source: their smoothed share of its words in parts per billion. Two
sources are compared by one task per block of the vocabulary, which gets both sources' sorted
(term number, count) arrays. A galloping intersection finds the terms that both have; terms
that one side lacks have that side's price of a count of zero, and terms that both lack are
added once, for all blocks together. A language as a whole takes part like one more source,
which gives the terms that a source uses more than its language does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from docweave.llm.links import written

NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Prices are parts of this, a power of 1000 so that long division stays within 64 bits.
SCALE_STEPS = 3
SCALE = 1000 ** SCALE_STEPS
SMOOTHING = 5
# Terms in one block of a language's vocabulary, about.
BLOCK_TERMS = 32_768
# How many terms of the smaller array are looked up at once.
STRIDE = 256
# Stands for a language as a whole. Members that are sources begin with an equals sign.
WHOLE = "*"


def prices(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * vocabulary))``, exactly."""
    whole = total + SMOOTHING * vocabulary
    price, rest = divmod(counts.astype(np.int64) + SMOOTHING, whole)
    for _ in range(SCALE_STEPS):
        digits, rest = divmod(rest * 1000, whole)
        price = price * 1000 + digits
    return price + 1


def find_sorted(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The place in ``many`` of every number of ``few``, or the length of ``many`` where it is
    absent. Both are sorted, without repeats.

    From where the last numbers were found, steps double until they pass the next ones, so that
    long stretches of ``many`` that ``few`` has nothing in are skipped.
    """
    places, at = np.full(len(few), len(many)), 0
    for start in range(0, len(few), STRIDE):
        wanted = few[start:start + STRIDE]
        step = len(wanted)
        while at + step < len(many) and many[at + step] < wanted[-1]:
            step *= 2
        near = many[at:at + step + 1]
        found = np.searchsorted(near, wanted)
        hit = np.flatnonzero(near[np.minimum(found, len(near) - 1)] == wanted) if len(near) else []
        places[start + np.asarray(hit, int)] = at + found[hit]
        at += int(found[-1])
    return places


def compare(left: tuple, right: tuple, vocabulary: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Compare two members' ``(numbers, counts, total)`` over the terms that either has.

    Gives the sum of price differences, how many terms there are, and for each term of ``left``
    its number and how far its price lies above the one of ``right``.
    """
    (a, a_counts, a_total), (b, b_counts, b_total) = left, right
    a_prices, b_prices = prices(a_counts, a_total, vocabulary), prices(b_counts, b_total, vocabulary)
    a_none, b_none = (int(prices(np.zeros(1), t, vocabulary)[0]) for t in (a_total, b_total))
    if len(a) <= len(b):
        places = find_sorted(a, b)
        shared = places < len(b)
        in_a, in_b = np.flatnonzero(shared), places[shared]
    else:
        places = find_sorted(b, a)
        shared = places < len(a)
        in_a, in_b = places[shared], np.flatnonzero(shared)
    lead = a_prices - b_none
    lead[in_a] = a_prices[in_a] - b_prices[in_b]
    only_b = np.ones(len(b), bool)
    only_b[in_b] = False
    gap = int(np.abs(lead).sum()) + int(np.abs(b_prices[only_b] - a_none).sum())
    return gap, len(a) + int(only_b.sum()), a, lead


def term_counts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``(lang, source, term, count, docs)``: occurrences, and documents with the term."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), CAPITALS, CAPITALS.lower())
    words = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"),
                        F.coalesce(source_col, F.lit("")).alias("source"),
                        F.array_remove(F.split(text, NOT_LETTERS), "").alias("words"))
    # Each document lists its words and then its distinct words, which count documents.
    return (words.select("lang", "source", F.size("words").alias("n"),
                         F.posexplode(F.concat("words", F.array_distinct("words")))
                         .alias("at", "term"))
            .groupBy("lang", "source", "term")
            .agg(F.count_if(F.col("at") < F.col("n")).alias("count"),
                 F.count_if(F.col("at") >= F.col("n")).alias("docs")))


def _number_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, count, block, number)`` of the terms in ``min_docs`` documents of their
    language or more; numbers follow the terms' order within a block."""
    kept = written(counts.groupBy("lang", "term").agg(F.sum("count").alias("count"),
                                                      F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "terms")
    blocks = kept.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("blocks"))
    return written(kept.join(blocks, "lang")
                   .withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
                   .withColumn("number", F.row_number().over(
                       Window.partitionBy("lang", "block").orderBy("term"))).drop("blocks"),
                   "numbered_terms")


def _compare_members(arrays: DataFrame, pairs: DataFrame, top: int) -> DataFrame:
    """``(lang, a, b, block, gap, n_terms, numbers, leads)`` per pair and block of terms; the last
    two, for pairs with a whole language, are the ``top`` terms that ``a`` uses more."""
    keys = ["lang", "a", "b", "block"]

    def side(name: str):
        found = arrays.join(pairs.withColumn("member", F.col(name)), ["lang", "member"])
        # New names for the columns, as both sides come from the same tables.
        return found.select(*[F.col(c).alias(c.split(".")[-1]) for c in (
            *keys, "terms.number", "terms.count", "a_total", "b_total", "vocabulary")]).groupBy(*keys)

    def merge(key, left, right):
        first = (left if left.num_rows else right).select(
            ["a_total", "b_total", "vocabulary"]).slice(0, 1).to_pylist()[0]

        def member(table, total):
            flat = [table.column(c).combine_chunks().flatten().to_numpy() if table.num_rows
                    else np.zeros(0, np.int64) for c in ("number", "count")]
            return (*flat, total)

        gap, n_terms, numbers, lead = compare(member(left, first["a_total"]),
                                              member(right, first["b_total"]), first["vocabulary"])
        more = np.flatnonzero(lead > 0) if key[2].as_py() == WHOLE else np.zeros(0, int)
        more = more[np.lexsort((numbers[more], -lead[more]))[:top]]
        return pa.table({**{k: pa.array([v.as_py()], v.type) for k, v in zip(keys, key)},
                         "gap": pa.array([gap], pa.int64()),
                         "n_terms": pa.array([n_terms], pa.int64()),
                         "numbers": pa.array([numbers[more].tolist()], pa.list_(pa.int32())),
                         "leads": pa.array([lead[more].tolist()], pa.list_(pa.int64()))})

    return side("a").cogroup(side("b")).applyInArrow(
        merge, "lang string, a string, b string, block int, gap bigint, n_terms bigint, "
               "numbers array<int>, leads array<bigint>")


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, lang_col: str = "lang",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by how far their prices lie apart,
    summed over the vocabulary: the terms that at least ``min_docs`` documents of the language
    hold. Part ``term`` ranks the ``top`` terms of the source that are dearer in it than in the
    language as a whole. Equal values rank by item. Terms are runs of letters, where only A to Z
    are lower-cased and every non-ASCII character is a letter.

    Null texts, languages and sources count as empty ones. Repeated rows count as often as they
    occur. A source without terms is compared all the same; a language without a vocabulary has
    distances of 0. An empty table gives no rows. Other columns are ignored.
    """
    counts = written(term_counts(docs, lang_col, source_col, text_col), "term_counts")
    terms = _number_terms(counts, min_docs)
    member = F.concat(F.lit("="), "source")
    used = (counts.drop("docs").withColumn("member", member)
            .join(terms.select("lang", "term", "block", "number"), ["lang", "term"])
            .select("lang", "member", "block", "number", "count")
            .unionByName(terms.select("lang", F.lit(WHOLE).alias("member"), "block", "number",
                                      "count")))
    arrays = written(used.groupBy("lang", "member", "block").agg(
        F.sort_array(F.collect_list(F.struct("number", "count"))).alias("terms"),
        F.sum("count").alias("total")), "term_arrays")

    sources = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"),
                          F.coalesce(source_col, F.lit("")).alias("source")).distinct()
    members = sources.select("lang", member.alias("member")).unionByName(
        sources.select("lang", F.lit(WHOLE).alias("member")).distinct())
    totals = arrays.groupBy("lang", "member").agg(F.sum("total").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    members = written(members.join(totals, ["lang", "member"], "left")
                      .join(sizes, "lang", "left").fillna(0, ["total", "vocabulary"]), "members")
    # Sources begin with "=", which sorts after the mark of a whole language.
    pairs = written(members.select("lang", F.col("member").alias("a"),
                                   F.col("total").alias("a_total"), "vocabulary")
                    .join(members.select("lang", F.col("member").alias("b"),
                                         F.col("total").alias("b_total")), "lang")
                    .where("a > b"), "member_pairs")
    compared = written(_compare_members(arrays, pairs, top), "compared_members")

    def none(total: str) -> Column:
        return F.expr(f"{SCALE * SMOOTHING} div nullif({total} + {SMOOTHING} * vocabulary, 0)")

    sums = compared.groupBy("lang", "a", "b").agg(F.sum("gap").alias("gap"),
                                                  F.sum("n_terms").alias("n_terms"))
    absent = F.coalesce((F.col("vocabulary") - F.coalesce("n_terms", F.lit(0)))
                        * F.abs(none("a_total") - none("b_total")), F.lit(0))
    apart = (pairs.where(F.col("b") != WHOLE).join(sums, ["lang", "a", "b"], "left")
             .withColumn("value", F.coalesce("gap", F.lit(0)) + absent)
             .select("lang", "value", F.explode(F.array(
                 F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                 F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way"))
             .select("lang", F.col("way.source").alias("source"), F.lit("pair").alias("part"),
                     F.expr("substring(way.item, 2)").alias("item"), "value"))
    dearer = (compared.where(F.col("b") == WHOLE)
              .select("lang", F.col("a").alias("source"), "block",
                      F.explode(F.arrays_zip("numbers", "leads")).alias("x"))
              .select("lang", "source", "block", F.col("x.numbers").alias("number"),
                      F.col("x.leads").alias("value"))
              .join(terms.select("lang", "block", "number", "term"), ["lang", "block", "number"])
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part")
                               .orderBy(F.desc("value"), "item"))
    return (apart.unionByName(dearer).withColumn("rank", rank)
            .where((F.col("part") == "pair") | (F.col("rank") <= top))
            .withColumn("source", F.expr("substring(source, 2)")))


# The same audit, computed term by term without arrays. HUGEINT keeps it exact.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
w AS (
    SELECT row, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM d),
kept AS (
    SELECT lang, term, count(*) AS total FROM w GROUP BY lang, term
    HAVING count(DISTINCT row) >= 30),
grp AS (SELECT DISTINCT lang, source FROM d),
cnt AS (SELECT lang, source, term, count(*) AS c FROM w GROUP BY lang, source, term),
cell AS (
    SELECT g.lang, g.source, k.term, k.total, coalesce(c.c, 0) AS c,
           sum(coalesce(c.c, 0)) OVER (PARTITION BY g.lang, g.source) AS n,
           count(*) OVER (PARTITION BY g.lang, g.source) AS v,
           sum(k.total) OVER (PARTITION BY g.lang, g.source) AS whole
    FROM grp AS g JOIN kept AS k ON k.lang = g.lang
    LEFT JOIN cnt AS c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
price AS (
    SELECT lang, source, term, c,
           CAST(1 + 1000000000::HUGEINT * (c + 5) // (n + 5 * v)::HUGEINT AS BIGINT) AS p,
           CAST(1 + 1000000000::HUGEINT * (total + 5) // (whole + 5 * v)::HUGEINT AS BIGINT) AS q
    FROM cell),
pair AS (
    SELECT a.lang, a.source, b.source AS item, CAST(sum(abs(a.p - b.p)) AS BIGINT) AS value
    FROM price AS a JOIN price AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY a.lang, a.source, b.source),
every AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM grp AS a JOIN grp AS b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pair AS p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM price WHERE c > 0 AND p > q),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part
                                      ORDER BY value DESC, item) AS INTEGER) AS rank
    FROM every)
SELECT lang, source, part, item, value, rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
