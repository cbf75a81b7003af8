"""The operators applied to a folder of tables.

Each function takes a SparkSession and the folder that holds
``documents.parquet`` (or ``embeddings.parquet``), runs one operator over the
whole table and returns one row per document, piece or vector. Long texts are
returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import (
    host_rules,
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    ngram_join,
    packing,
    passages,
    ranked_search,
    secret_scan,
    token_blocks,
    vector_dedup,
)
from tripledger.llm.storage import NO_ID
from tripledger.llm.tokenizing import tokenizer_json
from tripledger.workspace import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept, judged with its source."""
    df = host_rules.judge(documents(spark, data_dir), carry=["doc_id"])
    return df.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed", "kept")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many are dropped as shared, and a digest of what stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of every document."""
    df = mixing.mix(documents(spark, data_dir), carry=["doc_id"])
    return df.select("row.doc_id", "size", "source_size", "target", "taken")


def token_block_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write them as token blocks, read the files and return what they hold."""
    path = new_run_dir(spark, "token-blocks")
    token_blocks.write_token_blocks(documents(spark, data_dir), path, tokenizer_json(), end_id=2)
    return token_blocks.read_token_blocks(spark, path).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens with the sources in proportion."""
    df = packing.pack(documents(spark, data_dir), tokenizer_json(), end_id=0)
    return df.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                     "sequence_id", "offset")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the others."""
    df = passages.remove_repeated_passages(documents(spark, data_dir))
    return df.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    df = ngram_join.join_by_ngrams(documents(spark, data_dir), n=4, percent=85)
    return df.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    spans = secret_scan.find_secrets(documents(spark, data_dir))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def written(column):
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return spans.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(written(F.filter("spans", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def quality_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good, by two language models."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return lm_scoring.score(documents(spark, data_dir), good)


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding vector at a cosine of 0.9 or more."""
    df = vector_dedup.near_copies(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    none = F.lit(NO_ID)
    return df.select(F.nullif("id", none).alias("vec_id"), "n_links",
                     F.nullif("component_id", none).alias("component_id"), "kept")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or is put under, and the share of its words that say so."""
    df = license_scan.find_licenses(documents(spark, data_dir))
    names = F.filter("matches", lambda x: x["label"].isin([label for label, _ in license_scan.NAMES]))

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    starts = F.transform(names, lambda x: x["start"])
    return df.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        (F.col("n_covered") / F.greatest("n_words", F.lit(1))).alias("score"))


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match every benchmark item best, by the terms they share."""
    return ranked_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
