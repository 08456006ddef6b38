"""Secrets in texts: known patterns, and random strings by character Markov models.

Two models of which character follows which are trained, one from random strings over several
alphabets and one from all ordinary words of the texts, joined as identifiers and paths are.
A string is taken for a secret if the first model makes it likelier than the second, by a
limit that errs least on strings kept from training. All of it is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from docweave.llm.links import written
from docweave.llm.rules import bind

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"
# Whole words too short to be taken for random strings.
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9_/-]{2,19}(?![A-Za-z0-9+/_=-])"
JOINED_WORDS = 5
# Runs up to the next capital or joint, and each of those with the character after it.
PIECES = (r"(?s)([^A-Z_/-]+[A-Z_/-]?)", r"(?s)(?=([A-Z_/-].))")
# The alphabets of random strings: letters and digits, either case alone, hexadecimal, Base64.
ALPHABETS = (ALPHABET[:62], ALPHABET[:26] + ALPHABET[52:62], ALPHABET[26:62],
             "0123456789abcdef", ALPHABET[:64], ALPHABET[:62] + "_-")
RANDOM_SAMPLES = 6000
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def spans_of(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Where ``pattern`` matches, leftmost first and not overlapping, as an array of
    ``(start, kind, end, value)``; matches that fail ``keep`` count as read, but are left out."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern), matches, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), m.alias("m")))
    none = F.array().cast(f"array<{SPAN}>")

    def step(done, piece):
        start = done["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["m"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        piece["m"].alias("value"))
        good = piece["m"].isNotNull() if keep is None else F.coalesce(keep(piece["m"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(f"array<{SPAN}>").alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, first, step, lambda x: x["spans"])
                  ).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of assigned values, access keys and long hexadecimal strings."""
    return F.array_sort(F.concat(
        spans_of(text, ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        spans_of(text, ACCESS, 1), spans_of(text, HEX, 2)))


def train_markov(samples: DataFrame, text_col: str = "text", label_col: str = "is_secret",
                 smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each pair of characters, first character major.

    ``samples`` are strings labelled as random or ordinary. Only counts of character pairs
    reach the driver, at most two for each pair of :data:`ALPHABET`.
    """
    size = len(ALPHABET)
    # Pieces hold every pair once. The same ones come again and again, so they are counted first.
    pieces = (samples.select(F.col(label_col).cast("int").alias("label"), F.explode(F.concat(*[
        F.regexp_extract_all(text_col, F.lit(p), F.lit(1)) for p in PIECES])).alias("piece"))
              .groupBy("label", "piece").count())
    pairs = pieces.where(F.length("piece") > 1).select("label", "count", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("piece") - 1),
        lambda i: F.substring("piece", i, F.lit(2)))).alias("pair"))
    counts = {(r["label"], r["pair"]): r["count"] for r in pairs.where(
        F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("label", "pair").agg(
            F.sum("count").alias("count")).collect()}
    rows = {(k, a): size * smoothing + sum(counts.get((k, a + b), 0) for b in ALPHABET)
            for k in (0, 1) for a in ALPHABET}
    return [math.log((counts.get((1, a + b), 0) + smoothing) / rows[1, a])
            - math.log((counts.get((0, a + b), 0) + smoothing) / rows[0, a])
            for a in ALPHABET for b in ALPHABET]


def randomness(value: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of ``value``, a string over :data:`ALPHABET`, per character pair."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return bind(places, lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.get(table, a * len(ALPHABET) + b)),
        F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))) / (F.size(p) - 1))


def random_strings(spark: SparkSession, count: int = RANDOM_SAMPLES, size: int = 20) -> DataFrame:
    """``count`` strings ``text`` of ``size`` characters, from each of :data:`ALPHABETS` in turn."""
    letters = F.get(F.array(*map(F.lit, ALPHABETS)), (F.col("id") % len(ALPHABETS)).cast("int"))
    return spark.range(count).select("id", letters.alias("letters")).select(F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.substring(
            F.col("letters"), F.pmod(F.xxhash64("id", i), F.length("letters")).cast("int") + 1,
            F.lit(1))), "").alias("text"))


def joined_words(words: Column) -> Column:
    """Neighbouring ``words`` as ``a_b``, ``a-b``, ``a/b``, ``A_B`` and ``AB`` in turn, every word
    once; the last string may have fewer."""
    some = rf"[^ ]+(?: [^ ]+){{0,{JOINED_WORDS - 1}}}"

    def joined(group, i):
        return (F.when(i % 5 == 0, F.translate(group, " ", "_"))
                .when(i % 5 == 1, F.translate(group, " ", "-"))
                .when(i % 5 == 2, F.translate(group, " ", "/"))
                .when(i % 5 == 3, F.upper(F.translate(group, " ", "_")))
                .otherwise(F.translate(F.initcap(group), " ", "")))

    return F.transform(F.regexp_extract_all(F.array_join(words, " "), F.lit(some), F.lit(0)), joined)


def least_error_limit(scored: DataFrame) -> float:
    """The limit of ``ratio`` with the least share of random strings below it plus share of
    ordinary ones at or above it; of equals, the one nearest to 0."""
    rows = scored.groupBy("is_secret", F.floor(F.col("ratio") * 100).alias("at")).count().collect()
    total = {k: sum(r["count"] for r in rows if r["is_secret"] == k) for k in (0, 1)}

    def error(limit):
        return sum(r["count"] / total[r["is_secret"]] for r in rows
                   if (r["at"] >= limit) != bool(r["is_secret"]))

    limits = {0} | {r["at"] + k for r in rows for k in (0, 1)}
    return min(limits, key=lambda x: (round(error(x), 9), abs(x), x)) / 100


def _random_strings_in(text: Column) -> Column:
    return spans_of(text, RANDOM, 3, lambda m: m.rlike("[0-9]"))


def _ordinary_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def learn_randomness(found: DataFrame, min_ratio: float | None = None) -> tuple[list[float], float]:
    """The model of random against ordinary strings, and the ratio from which a string is random.

    ``found(base, words)`` are documents with their patterns' spans and their words. All words of
    all documents without such spans count as ordinary. ``found`` is read twice.
    """
    ordinary = found.where(F.size("base") == 0).select(
        F.explode(joined_words(F.col("words"))).alias("text"))
    samples = (random_strings(found.sparkSession).withColumn("is_secret", F.lit(1))
               .union(ordinary.withColumn("is_secret", F.lit(0)))
               .withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(5)) == 0))
    model = train_markov(samples.where("NOT held_out"))
    if min_ratio is None:
        min_ratio = least_error_limit(samples.where("held_out").select(
            "is_secret", randomness(F.col("text"), model).alias("ratio")))
    return model, min_ratio


def _all_spans(base: Column, others: Column, model: list[float], min_ratio: float) -> Column:
    """``base`` and those of ``others`` that are random and that no pattern's span touches."""
    more = F.filter(others, lambda x: ~F.exists(
        base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
        & (randomness(x["value"], model) >= min_ratio))
    return F.array_sort(F.concat(base, F.when(F.size(others) > 0, more).otherwise(others)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_ratio: float | None = None) -> DataFrame:
    """``(id, spans)`` of every row, in code points, ``end`` exclusive, by start, then kind.

    ``kind`` is a place in :data:`KINDS`. The models learn random strings from
    :func:`random_strings` and ordinary ones from the words of all documents without known
    patterns. A further string is a secret if its ratio reaches
    ``min_ratio`` per pair of characters (by default :func:`least_error_limit` on a fifth of
    the strings, kept from training), it has a digit, and no pattern's span touches it. Null
    and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = written(docs.select(
        F.col(id_col).alias("id"), base_spans(text).alias("base"),
        _random_strings_in(text).alias("others"), _ordinary_words(text).alias("words")), "secrets")
    model, min_ratio = learn_randomness(found, min_ratio)
    return found.select("id", _all_spans(F.col("base"), F.col("others"), model, min_ratio)
                        .alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each of ``spans``; touching spans become one."""
    def step(done, s):
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(
            F.concat(done["out"], gap, F.lit(mark)).alias("out"), s["end"].alias("at"))).otherwise(
            F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")))

    first = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None,
                   mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``, and ``length_col``, if given,
    set to the new length of the changed ones.

    The secrets are those of :func:`scan_secrets`. Texts are read once to learn what is random and
    once to be changed where they are, so that they never move between tasks. Ids play no part, and
    repeated rows stay as many as they are. Null texts stay null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    model, min_ratio = learn_randomness(written(docs.select(
        base_spans(text).alias("base"), _ordinary_words(text).alias("words")), "secret-patterns"))
    parts = F.struct(base_spans(text).alias("base"), _random_strings_in(text).alias("others"))
    spans = bind(parts, lambda p: _all_spans(p["base"], p["others"], model, min_ratio))
    redacted = "text without secrets"
    found = docs.withColumn(redacted, bind(spans, lambda s: F.when(
        F.size(s) > 0, redact(F.col(text_col), s, mark))))
    new = {text_col: F.coalesce(F.col(redacted), F.col(text_col))}
    if length_col is not None:
        length = F.length(F.col(redacted)).cast(docs.schema[length_col].dataType)
        new[length_col] = F.coalesce(length, F.col(length_col))
    return found.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
