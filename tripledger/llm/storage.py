"""Intermediate tables in shared storage, and joins that choose their side by size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.workspace import new_run_dir

#: Bytes up to which the smaller side of a join is sent to every task.
BROADCAST_BYTES = 96 * 1024 * 1024

#: The id that rows without one are given: it sorts before all others.
NO_ID = -(2**63)


#: Folders that ``stored`` has made in this process and that nobody has taken over with ``take_stored``.
_made: list[str] = []


def take_stored() -> list[str]:
    """The folders made by ``stored`` since the last call."""
    taken, _made[:] = list(_made), []
    return taken


def remove_stored(spark: SparkSession, folders: list[str]) -> None:
    """Delete ``folders``, which ``take_stored`` gave, once nothing reads them any more."""
    sc = spark.sparkContext
    for folder in folders:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later stages then start from files that every executor reaches, so a lost
    executor costs its running tasks only.
    """
    path = new_run_dir(df.sparkSession, label)
    _made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(docs: DataFrame, small: DataFrame, keys: list[str], row_bytes: Column | None = None,
           how: str = "left") -> DataFrame:
    """Join ``small`` (a stored table) to ``docs``.

    The size of ``small`` is measured first: up to ``BROADCAST_BYTES`` it is
    sent to all tasks and the texts in ``docs`` stay where they are; beyond
    that both sides are shuffled by the keys.
    """
    width = row_bytes if row_bytes is not None else F.lit(16 * (1 + len(small.columns)))
    size = small.agg(F.sum(width.cast("long"))).first()[0] or 0
    return docs.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, keys, how)


def row_id(column: str) -> Column:
    """A document id without nulls."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def text_key(column: str) -> Column:
    """Tells rows that repeat a document id apart by their text."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))
