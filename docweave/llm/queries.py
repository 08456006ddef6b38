"""The operators applied to whole corpus tables, with their production parameters.

Each function takes a session and the folder that holds one Parquet dataset per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from docweave.llm import (bpe, divergence, infilling, mixing, passages, quality_score, rules,
                          secret_scan, simhash, toxicity, vectors, warc)

VOCABULARY_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = [5, 2, 1]
# Documents with this remainder are kept from training, to measure the scores on them.
FOLDS, HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def fold(id_col: str = "doc_id", folds: int = FOLDS):
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links at cosine 0.9 and their groups, for every embedding."""
    return (vectors.near_duplicate_vectors(table(spark, root, "embeddings"), min_cosine=0.9)
            .select(F.col("id").alias("vec_id"), "n_links", "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives, as read back from them."""
    def page(column):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("bigint")

    return (warc.archive_pages(table(spark, root, "pages")).where("is_last")
            .select(page("record_id").alias("page_id"), "payload_bytes",
                    F.col("digest").alias("payload_digest"), "record_type",
                    page("refers_to").alias("refers_to")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return (rules.judge_quality(table(spark, root, "documents"))
            .withColumnRenamed("id", "doc_id"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has secrets, as ``kind:start:end`` lists and their digest."""
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    return (secret_scan.scan_secrets(table(spark, root, "documents"))
            .select(F.col("id").alias("doc_id"), count(0).alias("n_assign"),
                    count(1).alias("n_access"), count(2).alias("n_hex"),
                    F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                    listed(F.col("spans")).alias("spans")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicates(table(spark, root, "documents"), shingle_words=4, max_bits=4)
            .select(F.col("id").alias("doc_id"),
                    F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return (mixing.plan_mix(table(spark, root, "documents"), SOURCE_WEIGHTS, total_ratio=1.5,
                            max_repeat=2)
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def toxicity_index(docs: DataFrame, labels: DataFrame) -> toxicity.ExampleIndex:
    """An index of labelled documents outside the held-out fold."""
    return toxicity.fit_examples(docs, labels.where(fold() != HELD_OUT))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the examples that it rests on."""
    docs = table(spark, root, "documents")
    index = toxicity_index(docs, table(spark, root, "labels"))
    return (toxicity.score_texts(docs, index).withColumnRenamed("id", "doc_id")
            .select("doc_id", (fold() == HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    words = vocabulary()
    encoded = (bpe.encode(table(spark, root, "documents").select("doc_id", "text"), words)
               .select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",")
                              .cast("binary"), 256).alias("ids_sha256")))
    return (bpe.decode(encoded, words)
            .select("doc_id", "n_tokens", "ids_sha256",
                    F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents have, by document."""
    return (passages.repeated_passages(table(spark, root, "documents"), min_words=50)
            .select(F.col("id").alias("doc_id"), "first_word", "end_word"))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for infilling, and the digest of what it restores to."""
    restored = infilling.restore(F.col("output"), F.col("form"))
    return (infilling.rearrange(table(spark, root, "documents"), seed=1)
            .select(F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form",
                    "prefix_chars", "middle_chars",
                    F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                    F.sha2(restored.cast("binary"), 256).alias("restored_sha256")))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and by which words."""
    return divergence.audit_sources(table(spark, root, "documents"), min_docs=30, top=50)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside the held-out fold."""
    held_out = fold(folds=QUALITY_FOLDS) == QUALITY_HELD_OUT
    return (quality_score.score_quality(table(spark, root, "documents"),
                                        table(spark, root, "labels").where(~held_out))
            .withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
