"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it left and
the folder of tables. Its result is written as Parquet and read again before
the next stage, so a run can be resumed or inspected at each of them. A stage
therefore begins by deleting the intermediate tables of the one before. All but
the last return the columns of the documents.

Rows may repeat, have nulls in any column and carry columns of any name besides
``doc_id``, ``text`` and ``source``; an empty table passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import host_rules, line_dedup, mixing, ngram_join, packing
from tripledger.llm.native_text import words
from tripledger.llm.storage import attach, remove_stored, row_id, stored, take_stored, text_key
from tripledger.llm.tokenizing import tokenizer_json


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Intermediate tables of the stage that ran last.
_left: list[str] = []


def _stage(work: Stage) -> Stage:
    """``work``, which first deletes what the stage before it left behind and remembers its own tables."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_stored(spark, _left)
        take_stored()
        result = work(spark, docs, sf_dir)
        _left[:] = take_stored()
        return result

    return run_stage


def _with_text(docs: DataFrame, columns: list[str], text) -> DataFrame:
    """The columns of ``row`` with a new text, and its length where the documents state one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


@_stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their source."""
    return host_rules.judge(docs).where("kept").select("row.*")


@_stage
def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share."""
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    return _with_text(line_dedup.drop_shared_lines(docs), docs.columns, text)


@_stage
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; documents without words all stay."""
    kept = stored(ngram_join.join_by_ngrams(docs).where("kept").groupBy("id", "text_key").agg(
        F.count_if(F.col("n_shingles") > 0).alias("rows")), "pipeline-kept")
    keyed = docs.select(F.struct("*").alias("row"), row_id("doc_id").alias("id"), text_key("text").alias("text_key"))
    found = attach(keyed, kept, ["id", "text_key"], how="inner")
    once = found.where("rows > 1").dropDuplicates(["id", "text_key"])
    return found.where("rows <= 1").unionByName(once).select("row.*")


@_stage
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources have their target sizes.

    The document at the border of a source's budget is cut to the words that
    are left. Documents without words cost nothing and stay.
    """
    size, taken = F.col("size"), F.col("taken")
    rest = F.filter(F.array(taken % size), lambda n: n > 0)
    copies = F.when(size == 0, F.array(size)).otherwise(
        F.concat(F.array_repeat(size, F.expr("int(taken div size)")), rest))
    df = mixing.mix(docs).select("row", "size", F.explode(copies).alias("n"))
    text = F.col("row.text")
    return _with_text(df, docs.columns, F.when(F.col("n") == size, text).otherwise(
        F.array_join(F.slice(words(text), F.lit(1), F.col("n").cast("int")), " ")))


@_stage
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1,024 ids with the sources in proportion."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
