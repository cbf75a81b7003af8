"""Mine hard negatives: vectors of another label that are nearly as close as those of the same one.

Vectors are scaled to whole numbers, so that every score is an exact inner
product. Anchors and vectors are cut into tiles, and each task multiplies one
tile of anchors with one of vectors by Strassen's method. It keeps the best few
of each anchor, and those of all tiles are merged. A first round over vectors of
the anchors' own labels gives the positives, a second one over all vectors the
negatives whose scores lie in the window below each positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import attach, stored

POSITIVES = NEGATIVES = 5

#: Vectors and anchors in one tile, rows multiplied at once, and the size up to which numbers are multiplied directly.
TILE, STRIP, LEAF = 8192, 1024, 32


def strassen(a: np.ndarray, b: np.ndarray, bound: float | None = None) -> np.ndarray:
    """The exact product of two int64 matrices.

    Odd sizes are padded with zeros. ``bound`` is at least as large as any sum
    in the product; doubles hold sums below 2**53 exactly and multiply faster.
    """
    if bound is None:
        bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if min(*a.shape, b.shape[1]) <= LEAF:
        return (a.astype("f8") @ b.astype("f8")).astype("i8") if bound < 2**53 else a @ b
    rows, columns = len(a), b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1, m2, m3, m4, m5, m6, m7 = (strassen(x, y, 4 * bound) for x, y in [
        (a11 + a22, b11 + b22), (a21 + a22, b11), (a11, b12 - b22), (a22, b21 - b11),
        (a11 + a12, b22), (a21 - a11, b11 + b12), (a12 - a22, b21 + b22)])
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype("i8")


def _scale(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers; those that are null or empty, or hold null or non-finite numbers, are left out."""
    for batch in batches:
        whole, top = [], []
        for x in batch["vector"]:
            v = None if not x.is_valid or x.values.null_count else x.values.to_numpy(zero_copy_only=False).astype("f8")
            v = np.floor(scale * v) if v is not None and len(v) and np.isfinite(v).all() else None
            top.append(None if v is None else float(np.abs(v).max()))
            whole.append(None if v is None else np.clip(v, -2**31, 2**31 - 1).astype("<i4").tobytes())
        rows = [*batch.select(["id", "label", "anchor"]).columns, pa.array(whole, pa.binary()), pa.array(top, pa.float64())]
        yield pa.RecordBatch.from_arrays(rows, ["id", "label", "anchor", "vector", "top"]).filter(pa.array([x is not None for x in top]))


def _tiles(anchors: DataFrame, rows: DataFrame, part: Column, choose: Callable, schema: str) -> DataFrame:
    """What ``choose(anchors, rows, scores)`` finds in every tile, over all anchors and rows that agree in ``part``."""
    def cut(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        df = df.withColumn("part", part)
        tiles = stored(df.groupBy("part").agg(F.ceil(F.count("*") / TILE).alias(name)), "negative-tiles")
        return df, tiles

    def multiply(tile: pa.Table) -> pa.Table:
        left, right, found = tile.filter(tile["turn"]), tile.filter(pc.invert(tile["turn"])), []
        if len(left) and len(right):
            y = _matrix(right["vector"]).T
            for a in range(0, len(left), STRIP):
                some = left.slice(a, STRIP)
                x = _matrix(some["vector"])
                found += choose(some, right, np.hstack([strassen(x, y[:, b:b + STRIP]) for b in range(0, len(right), STRIP)]))
        kinds = [(f.split()[0], pa.int64()) for f in schema.split(", ")]
        columns = [np.concatenate(x) for x in zip(*found)] or [[]] * len(kinds)
        return pa.table([pa.array(x, kind) for x, (_, kind) in zip(columns, kinds)], names=[name for name, _ in kinds])

    (anchors, high), (rows, wide) = cut(anchors, "high"), cut(rows, "wide")
    sizes = stored(high.join(wide, "part"), "negative-sizes")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    spread = F.xxhash64("key")
    left = attach(anchors, sizes, ["part"], how="inner").withColumns(
        {"turn": F.lit(True), "i": F.pmod(spread, "high"), "j": every("wide")})
    right = attach(rows, sizes, ["part"], how="inner").withColumns(
        {"turn": F.lit(False), "i": every("high"), "j": F.pmod(spread, "wide")})
    return left.unionByName(right, allowMissingColumns=True).groupBy("part", "i", "j").applyInArrow(multiply, schema)


def _first(scores: np.ndarray, ids: np.ndarray, able: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among those that are ``able``, equal ones by id."""
    at = np.flatnonzero(able)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def mine(vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding",
         positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives for every row that ``anchor`` (a condition on the columns of ``vectors``) selects.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each of them, the first ``negatives`` rows of other
    labels count whose score is from ``low`` to ``high`` percent of the
    positive's. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. A score is the
    inner product after every component x became floor(``scale`` * x); equal
    scores go by smaller id.

    Rows without an id, a label or a vector, or with null or non-finite
    components, take no part. Repeated rows count once; rows that share only
    their id are rows of their own. Vectors of different lengths do not meet.
    An empty table gives an empty result. Raises when a score might not fit 64 bits.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(embedding).alias("vector"), F.col(label).alias("named"))
    rows = rows.where("id IS NOT NULL AND named IS NOT NULL").drop("named").mapInArrow(
        lambda batches: _scale(batches, scale), "id long, label long, anchor boolean, vector binary, top double")
    rows = stored(rows.withColumn("key", F.xxhash64("id", "label", "vector")).dropDuplicates(["id", "key"]), "negative-vectors")
    top, width = rows.agg(F.max("top"), F.max(F.length("vector") / 4)).first()
    if top is not None and (top >= 2**31 or top * top * width >= 2**63):
        raise ValueError(f"components up to {top / scale} are too large for exact scores")

    def same_label(anchors: pa.Table, others: pa.Table, scores: np.ndarray) -> list[tuple]:
        keys, own, ids = anchors["key"].to_numpy(), others["key"].to_numpy(), others["id"].to_numpy()
        found = []
        for i, key in enumerate(keys):
            at = _first(scores[i], ids, own != key, positives)
            found.append((np.full(len(at), key), ids[at], scores[i][at], own[at]))
        return found

    def near(anchors: pa.Table, others: pa.Table, scores: np.ndarray) -> list[tuple]:
        labels, ids, found = others["label"].to_numpy(), others["id"].to_numpy(), []
        names = zip(*(anchors[c].to_pylist() for c in ("id", "key", "label", "positives")))
        for (one, key, label, known), score in zip(names, scores):
            other = labels != label
            for place, goal in enumerate(known):
                able = other & (low * goal["score"] <= 100 * score) & (100 * score <= high * goal["score"])
                at = _first(score, ids, able, negatives)
                found.append((*(np.full(len(at), x) for x in (one, key, place, goal["id"], goal["score"])), ids[at], score[at]))
        return found

    anchors = rows.where("anchor")
    kept = ["key", "id", "label", "vector"]
    found = _tiles(anchors.select("key", "label", "vector"), rows.select(*kept), F.xxhash64("label", F.length("vector")), same_label,
                   "key long, positive long, score long, other long")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "positive", "other")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    found = stored(found.groupBy("key").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "positive", "score"))),
        lambda x: F.struct(x["positive"].alias("id"), x["score"].alias("score"))).alias("positives")), "negative-positives")
    found = _tiles(anchors.select(*kept).join(found, "key"), rows.select(*kept), F.length("vector").cast("long"), near,
                   "anchor_id long, key long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("key", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
