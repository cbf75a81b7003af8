"""Drop lines that many documents share: menus, notices, licence headers.

Lines are compared by a key: the line without white space at its ends and with
A to Z in lower case. Long keys found in many documents lose their lines
everywhere except in the document with the largest id, so one copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.native_text import lower_ascii, strip
from tripledger.llm.storage import attach, row_id, stored, text_key

MIN_KEY_CHARS = 40
MIN_DOCUMENTS = 5


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int = MIN_KEY_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The positions to drop: ``id``, ``text_key``, ``dropped`` (ascending, from 0).

    Only hashes travel: 128 bits a line, so that two lines do not meet by
    chance in any corpus. The shared ones are few and go to where the lines are.
    """
    lines = docs.select(row_id(doc_id).alias("id"), text_key(text).alias("text_key"),
                        F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keys = lines.select("id", "text_key", "at", lower_ascii(strip(F.col("line"))).alias("key"))
    keys = keys.where(F.length("key") >= min_chars).select(
        "id", "text_key", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    shared = stored(keys.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
                    .where(F.col("n") >= min_documents).drop("n"), "shared-line-keys")
    return (attach(keys, shared, ["h1", "h2"], how="inner").where(F.col("id") != F.col("keeper"))
            .groupBy("id", "text_key").agg(F.sort_array(F.collect_set("at")).alias("dropped")))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document with its shared lines dropped and the rest joined in order.

    Returns ``row`` (a struct of all input columns, as they were), ``n_lines``,
    ``n_dropped`` and ``kept_text``. A null text counts as one empty line. Rows
    that repeat an id count as one document; rows without an id share the
    lowest id.
    """
    drops = stored(shared_lines(docs, doc_id, text, min_chars, min_documents), "shared-lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       row_id(doc_id).alias("id"), text_key(text).alias("text_key"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    df = attach(rows, drops, ["id", "text_key"], 40 + 4 * F.size("dropped")).select(
        "row", "body", "dropped", F.split("body", "\n").alias("lines"))

    def between(k):
        """The lines after the k-th dropped one and before the next."""
        start = F.coalesce(F.get("dropped", k - 1) + 1, F.lit(0))
        return F.slice("lines", start + 1, F.coalesce(F.get("dropped", k), F.size("lines")) - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), between)), "\n")
    return df.select("row", F.size("lines").cast("long").alias("n_lines"),
                     F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                     F.when(F.col("dropped").isNull(), F.col("body")).otherwise(kept).alias("kept_text"))
