"""Quality rules with thresholds that follow the corpus.

Counts per document are column expressions over whole texts. Limits come from quantile
sketches of each language and source, which merge in any order, instead of fixed cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from docweave.llm.links import written

SPACE = r"[\x20\x09-\x0D]+"
WORD_LETTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
# The ratios judged. The least distance of their limits from the group's upper quantile follows
# the group's tail, between these two values.
RATIOS = {"symbol_ratio": (0.2, 0.3), "repeat_ratio": (0.3, 0.4), "line_ratio": (0.4, 0.5),
          "word_length": (1.0, 1.5)}
TAIL_QUANTILE = 0.99
TAIL_SLACK = 3.0


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of three words that occur twice or more in ``words``."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(
        F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)))

    def covered(starts: Column) -> Column:
        # A window adds its three words, less those that the next repeated window covers.
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: b - a)
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.least(
            F.lit(3), F.coalesce(gap, F.lit(3))))

    def repeated(marks: Column) -> Column:
        order = F.sort_array(F.transform(marks, lambda m, i: F.struct(m.alias("m"), i.alias("i"))))
        return bind(order, lambda s: bind(F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, i: F.struct(
                x["i"].alias("i"), ((x["m"] == F.get(s, i + 1)["m"])
                                    | (x["m"] == F.get(s, i - 1)["m"])).alias("twice"))),
                lambda x: F.coalesce(x["twice"], F.lit(False))), lambda x: x["i"])), covered))

    return F.when(F.size(words) < 4, 0).otherwise(bind(windows, lambda marks: F.when(
        F.size(F.array_distinct(marks)) == F.size(marks), 0).otherwise(repeated(marks))))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``(id, *keys, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` per row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_LETTER))
    by_word = bind(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    by_line = bind(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    return (docs.select(F.col(id_col).alias("id"), *keys, by_word.alias("w"), by_line.alias("l"),
                        symbols.cast("bigint").alias("n_symbols"))
            .select("id", *keys, *[F.col(c).cast("bigint").alias(c[2:]) for c in (
                "w.n_words", "w.word_chars", "l.n_dup_lines", "l.n_lines", "w.n_repeat_words")],
                "n_symbols"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keys: tuple[str, ...] = ("lang", "source"), min_words: int = 50,
                  max_repeat_percent: int = 50, quantile: float = 0.75,
                  slack: float = 6.0) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in
    repeated windows. Of the rest, a document is dropped if one of its ratios (symbols per
    word, share of repeated words, share of repeated lines, characters per word) lies above
    its group's ``quantile`` by over ``slack`` times the distance from the median to that
    quantile, and by over :data:`TAIL_SLACK` times the distance from there to the
    :data:`TAIL_QUANTILE`, held within the bounds in :data:`RATIOS`, so that uniform groups keep
    their ordinary documents and a tail of poor ones doesn't lift the limit. Groups are the combinations of ``keys``, null being a value of its own.
    A null text has no words. Repeated rows are judged alike; other columns are ignored.
    """
    counts = text_counts(docs, id_col, text_col, keys)
    words = F.greatest("n_words", F.lit(1))
    ratios = {"symbol_ratio": F.col("n_symbols") / words,
              "repeat_ratio": F.col("n_repeat_words") / words,
              "line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
              "word_length": F.col("word_chars") / words}
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    named = [F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in keys]
    judged = written(counts.withColumns(ratios).withColumn("base_failed", failed)
                     .withColumn("group", F.to_json(F.array(*named))), "quality")
    sketches = judged.where("NOT base_failed").groupBy("group").agg(*[
        F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])

    def limit(ratio: str) -> Column:
        middle, high, tail = (F.kll_sketch_get_quantile_double(ratio, F.lit(q))
                              for q in (0.5, quantile, TAIL_QUANTILE))
        low, top = map(F.lit, RATIOS[ratio])
        return high + F.greatest(slack * (high - middle),
                                 F.least(F.greatest(TAIL_SLACK * (tail - high), low), top))

    limits = sketches.select("group", *[limit(r).alias(f"{r}_limit") for r in RATIOS])
    within = ~F.col("base_failed")
    for r in RATIOS:
        within &= F.col(r) <= F.col(f"{r}_limit")
    return (judged.join(limits, "group", "left")
            .withColumn("kept", F.coalesce(within, F.lit(False)))
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", *RATIOS))
