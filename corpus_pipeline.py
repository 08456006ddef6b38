"""From raw documents to encoded training text, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it kept and
``root`` the folder of the corpus tables, and returns documents with the same columns; the
last one returns token ids. Stages pass further columns on, count null texts as empty, and give an
empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from docweave.llm import bpe, mixing, queries, secret_scan, simhash, toxicity
from docweave.llm.links import written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity scores one half or more, each row judged by its text."""
    return toxicity.drop_toxic(docs, queries.toxicity_index(
        queries.table(spark, root, "documents"), queries.table(spark, root, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Rows of one id stay or go together;
    rows without an id stay."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows."""
    return secret_scan.redact_secrets(docs, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights. A null source is one of
    its own; rows without an id are left out."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS, total_ratio=1.5, max_repeat=2)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text; ``intact`` says that they decode to it.

    The ids are written before they are decoded. In one pass every task would need two Python
    workers, and executors keep those, with their memory, for the jobs that follow.
    """
    words = queries.vocabulary()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    encoded = written(bpe.encode(
        docs.select("doc_id", "lang", "source", digest.alias("digest"), "text"), words), "tokens")
    return (bpe.decode(encoded, words, keep_ids=True)
            .select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"),
                    F.col("ids").alias("tokens"), (digest == F.col("digest")).alias("intact")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each over what the last one wrote."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
