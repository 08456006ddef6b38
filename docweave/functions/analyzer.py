"""The collection's text analyzer as Spark column expressions and one Pandas UDF.

Chain (in this order): word tokenizer, lower case, English stop words, Porter stemmer,
English possessive removal, Russian stop words, Snowball Russian stemmer. Tokenizing and
stop-word removal are built-in expressions; only the stemming chain runs in Python, batched
through Arrow with each distinct token of a batch stemmed once.
"""

from __future__ import annotations

import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import stemmers
from docweave.functions.stemmers import porter_stem, remove_possessive, russian_stem

# The stemming UDF and the stemmers travel with the task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(stemmers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Word runs: letters of any script, decimal digits, combining marks and underscores. An
# apostrophe (' or U+2019) or period between two letters, or a period or comma between two
# digits, joins two runs into one token.
_RUN = "[\\p{L}\\p{Nd}\\p{M}_]+"
TOKEN_PATTERN = (f"{_RUN}(?:(?:(?<=\\p{{L}})['\u2019.](?=\\p{{L}})"
                 f"|(?<=\\p{{Nd}})[.,](?=\\p{{Nd}})){_RUN})*+")
MAX_TOKEN = 255

# English stop words of the analyzer (the 33-word list).
ENGLISH_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is",
    "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there",
    "these", "they", "this", "to", "was", "will", "with",
)

# Russian stop words of the Snowball project's Russian list, in its order.
RUSSIAN_STOP_WORDS = (
    "и", "в", "во", "не", "что", "он", "на", "я", "с", "со", "как", "а", "то", "все", "она",
    "так", "его", "но", "да", "ты", "к", "у", "же", "вы", "за", "бы", "по", "только", "ее",
    "мне", "было", "вот", "от", "меня", "еще", "нет", "о", "из", "ему", "теперь", "когда",
    "даже", "ну", "вдруг", "ли", "если", "уже", "или", "ни", "быть", "был", "него", "до",
    "вас", "нибудь", "опять", "уж", "вам", "сказал", "ведь", "там", "потом", "себя", "ничего",
    "ей", "может", "они", "тут", "где", "есть", "надо", "ней", "для", "мы", "тебя", "их",
    "чем", "была", "сам", "чтоб", "без", "будто", "человек", "чего", "раз", "тоже", "себе",
    "под", "жизнь", "будет", "ж", "тогда", "кто", "этот", "говорил", "того", "потому",
    "этого", "какой", "совсем", "ним", "здесь", "этом", "один", "почти", "мой", "тем",
    "чтобы", "нее", "кажется", "сейчас", "были", "куда", "зачем", "сказать", "всех",
    "никогда", "сегодня", "можно", "при", "наконец", "два", "об", "другой", "хоть", "после",
    "над", "больше", "тот", "через", "эти", "нас", "про", "всего", "них", "какая", "много",
    "разве", "сказала", "три", "эту", "моя", "впрочем", "хорошо", "свою", "этой", "перед",
    "иногда", "лучше", "чуть", "том", "нельзя", "такой", "им", "более", "всегда", "конечно",
    "всю", "между",
)
_RUSSIAN_STOP = frozenset(RUSSIAN_STOP_WORDS)
STOP_WORDS = ENGLISH_STOP_WORDS + RUSSIAN_STOP_WORDS


def token_array(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; tokens over 255 code points are cut into
    255-code-point pieces, each a token of its own."""
    raw = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    pieces = F.transform(raw, lambda t: F.when(
        F.length(t) > MAX_TOKEN,
        F.regexp_extract_all(t, F.lit(f"(?s).{{1,{MAX_TOKEN}}}"), 0)).otherwise(F.array(t)))
    return F.flatten(pieces)


def stem_token(token: str) -> str | None:
    """Porter, possessive removal, Russian stop word (None), Snowball Russian."""
    t = remove_possessive(porter_stem(token))
    if t in _RUSSIAN_STOP:
        return None
    return russian_stem(t)


@F.pandas_udf(T.StringType())
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Vectorized stemming chain; each distinct token of an Arrow batch is stemmed once."""
    uniq = {t: (stem_token(t) if t is not None else None) for t in tokens.unique()}
    return tokens.map(uniq)


def unpivot_text(df: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """``(key, field, text)`` rows for the non-null values of the given text columns."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text"))
                      for f in fields])
    return (df.select(key, F.explode(pairs).alias("x"))
            .select(key, "x.field", "x.text").where(F.col("text").isNotNull()))


def tokenize(texts: DataFrame, key: str = "id") -> DataFrame:
    """``(key, field, position, token)`` for every token of ``texts(key, field, text)``."""
    return texts.select(key, "field", F.posexplode(token_array(F.col("text")))
                        .alias("position", "token"))


def remove_stop_words(tokens: DataFrame) -> DataFrame:
    """Drop English and Russian stop words, keeping the original positions."""
    return tokens.where(~F.col("token").isin(*STOP_WORDS))


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_token_lists(tokens: pd.Series) -> pd.Series:
    """The stemming chain as a list of zero (late Russian stop word) or one term."""
    uniq = {}
    for t in tokens.unique():
        term = stem_token(t) if t is not None else None
        uniq[t] = [] if term is None else [term]
    return tokens.map(uniq)


def stem(tokens: DataFrame) -> DataFrame:
    """Add ``term`` (the stemming chain's result; null for a late Russian stop word)."""
    return tokens.withColumn("term", stem_tokens("token"))


def analyze(texts: DataFrame, key: str = "id") -> DataFrame:
    """``(key, field, position, term)`` for every surviving token of ``texts``.

    Stems come as zero- or one-element lists that are exploded, so dropping a late stop word
    needs no filter on the UDF's output (which the optimizer would evaluate twice).
    """
    tokens = remove_stop_words(tokenize(texts, key))
    return tokens.select(key, "field", "position",
                         F.explode(stem_token_lists("token")).alias("term"))


@F.pandas_udf(T.MapType(T.StringType(), T.IntegerType()))
def count_terms(token_lists: pd.Series) -> pd.Series:
    """How often each term comes from a list of tokens without stop words."""
    known = {}

    def counted(tokens) -> dict[str, int]:
        found = Counter()
        for token, count in Counter(() if tokens is None else tokens).items():
            if token not in known:
                known[token] = stem_token(token)
            if known[token] is not None:
                found[known[token]] += count
        return dict(found)

    return token_lists.map(counted)


def term_counts(texts: Column) -> Column:
    """The analyzed terms of an array of texts with their occurrences, as a map in the same row."""
    tokens = F.flatten(F.transform(F.filter(texts, lambda t: t.isNotNull()), token_array))
    return count_terms(F.filter(tokens, lambda t: ~t.isin(*STOP_WORDS)))
