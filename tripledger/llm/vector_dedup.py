"""Near copies among embedding vectors.

Each pass gives every vector a key of random-projection signs and sorts all
vectors by it. Vectors that point almost the same way share long key prefixes
and stand close together, so each is compared with its neighbours only. Pairs
over the threshold from all passes are united.

In a dense topic many vectors share a prefix, and a pair needs a longer one to
stand close together. So every pass also measures, for each vector, how long a
prefix its near copies had to share. A vector stays in further passes until a
near copy right at the threshold was met with the set probability; closer ones
are met sooner. Every table goes through the first passes, whatever its size.
Where further ones would take more work than comparing the vectors that are
left, whose prefixes stay crowded, with one another, these are compared in full.

Inside the components found, links are then counted in full, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.components import block_components, connected_components
from tripledger.llm.storage import row_id, stored

COSINE = 0.9
NEIGHBOURS = 512
RECALL = 0.995
KEY_BITS = 63

#: Vectors of one component that one task compares with as many others.
BLOCK_ROWS = 2048


def passes_needed(n: int, cosine: float, neighbours: int, recall: float) -> int:
    """Passes until a pair at ``cosine`` stood within ``neighbours`` of each other once with chance ``recall``.

    This holds for vectors spread evenly, and is where the passes start.

    That takes an equal prefix of about log2(n / neighbours) signs, each equal
    with chance 1 - angle / pi.
    """
    together = (1 - math.acos(cosine) / math.pi) ** max(0.0, math.log2(max(2, n) / neighbours))
    return max(2, math.ceil(math.log(1 - recall) / math.log(1 - min(together, 0.99))))


def _unit(column: pa.Array) -> list[bytes | None]:
    """Unit vectors as bytes; None for null, zero, and vectors with null or non-finite parts."""
    out = []
    for x in column:
        v = None if not x.is_valid or x.values.null_count else x.values.to_numpy(zero_copy_only=False).astype("f8")
        top = np.abs(v).max() if v is not None and len(v) and np.isfinite(v).all() else 0
        out.append(((v / top) / np.linalg.norm(v / top)).tobytes() if top else None)
    return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "f8").reshape(len(column), -1)


def _planes(k: int, dim: int) -> np.ndarray:
    """The random planes of pass ``k``."""
    return np.random.Generator(np.random.PCG64([k, dim])).standard_normal((dim, KEY_BITS))


def _shared_signs(signs: np.ndarray, other: int) -> np.ndarray:
    """How many leading signs each key has in common with another."""
    differ = signs ^ other
    return KEY_BITS - (differ[:, None] >> np.arange(KEY_BITS) > 0).sum(axis=1)


def neighbour_links(vectors: DataFrame, passes: range, cosine: float, neighbours: int) -> DataFrame:
    """Links ``a``, ``b`` between ``key``s of ``vectors`` whose unit vectors stand close in any of the ``passes``.

    Rows with a ``chance`` have that of ``pass`` to bring vector ``a`` together
    with another one right at the threshold.
    """
    spread = math.sqrt(2 * (1 / cosine**2 - 1))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in set(batch["dim"].to_pylist()):
                rows = batch.filter(pa.compute.equal(batch["dim"], dim))
                x = _matrix(rows["unit"])
                for k in passes:
                    signs = (x @ _planes(k, dim) > 0) @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype="i8"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), k, "i4")), rows["dim"], pa.array(signs), rows["key"], rows["unit"]],
                        ["pass", "dim", "signs", "key", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size < 2 * neighbours:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks()
            first = 0
            while first + 2 * neighbours <= size:
                yield block(rows.slice(first, 2 * neighbours))
                first += neighbours
            waiting, size = rows.slice(first).to_batches(), size - first
        if waiting:
            yield block(pa.Table.from_batches(waiting))

    def block(rows: pa.Table) -> pa.RecordBatch:
        keys, signs, out = rows["key"].to_numpy(), rows["signs"].to_numpy(), []
        group = rows["pass"].to_numpy().astype("i8") << 32 | rows["dim"].to_numpy()
        for one in np.unique(group):
            own = np.flatnonzero(group == one)
            x = _matrix(rows["unit"].take(pa.array(own)))
            label = block_components(x @ x.T >= cosine)
            other = np.flatnonzero(label != np.arange(len(own)))
            out.append((keys[own[other]], keys[own[label[other]]], np.full(len(other), one >> 32), np.full(len(other), -1.0)))
            # Whatever shares more signs with a vector than the first and the last row do stands between them.
            inside = signs[own]
            depth = 1 + np.maximum(_shared_signs(inside, inside[0]), _shared_signs(inside, inside[-1]))
            # The further a vector is from a plane, the surer its near copies are on the same side.
            same = (1 + np.frompyfunc(math.erf, 1, 1)(np.abs(x @ _planes(int(one >> 32), int(one & 0xFFFFFFFF))) / spread).astype("f8")) / 2
            same = np.column_stack([np.ones(len(own)), np.cumprod(same, axis=1), np.zeros(len(own))])
            chance = np.minimum(same[np.arange(len(own)), depth], 1 - 1e-9)
            out.append((keys[own], keys[own], np.full(len(own), one >> 32), chance))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "pass", "chance"])

    placed = vectors.select("key", "dim", "unit").mapInArrow(
        order, "pass int, dim int, signs long, key long, unit binary")
    by = ["pass", "dim", "signs", "key"]
    return placed.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(
        compare, "a long, b long, pass long, chance double")


def all_links(vectors: DataFrame, n: int, cosine: float, block_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the ``n`` ``vectors`` as comparing each with every other does."""
    def meet(table: pa.Table) -> pa.Table:
        keys, x = table["key"].to_numpy(), _matrix(table["unit"])
        label = block_components(x @ x.T >= cosine)
        other = np.flatnonzero(label != np.arange(len(keys)))
        return pa.table({"a": keys[other], "b": keys[label[other]]})

    blocks = -(-n // block_rows)
    rows = vectors.select("key", "dim", "unit", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return rows.groupBy("dim", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(
        meet, "a long, b long")


def near_links(vectors: DataFrame, cosine: float, neighbours: int, recall: float, block_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect near copies, each met with chance ``recall`` at least."""
    links, left, done, n = vectors.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0), vectors, 0, vectors.count()
    passes = passes_needed(n, cosine, neighbours, recall)
    left = left.withColumn("missed", F.lit(0.0))
    while n and (not done or n > 2 * neighbours * passes):
        found = stored(neighbour_links(left, range(done, done + passes), cosine, neighbours), "vector-passes")
        links = links.unionByName(found.where("chance < 0").select("a", "b").distinct())
        met = found.where("chance >= 0").groupBy("a", "pass").agg(F.max("chance").alias("chance")).groupBy(
            F.col("a").alias("key")).agg(F.sum(F.log1p(-F.col("chance"))).alias("new"))
        left = stored(left.drop("new").join(met, "key").withColumn("missed", F.col("missed") + F.col("new")).where(
            F.col("missed") > math.log(1 - recall)), "vector-left")
        n, missed, new = left.agg(F.count("*"), F.avg("missed"), F.avg("new")).first()
        if n:  # as many passes as these vectors still need at the rate measured
            done, passes = done + passes, math.ceil(passes * min(n, (math.log(1 - recall) - missed) / min(new, -1e-9)))
    return links.unionByName(all_links(left, n, cosine, block_rows)) if n else links


def count_links(members: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """For every ``key``, ``others``: how many vectors of other keys in its component link with it.

    ``members`` has ``component``, ``key``, ``copies`` and ``unit``. Large
    components are cut into blocks, and every two blocks meet in one task.
    """
    def meet(table: pa.Table) -> pa.Table:
        block, one, two = (table[c].to_numpy() for c in ("block", "low", "high"))
        keys, copies, x = table["key"].to_numpy(), table["copies"].to_numpy(), _matrix(table["unit"])
        if one[0] == two[0]:
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            return pa.table({"key": keys, "others": linked @ copies})
        left, right = np.flatnonzero(block == one[0]), np.flatnonzero(block == two[0])
        linked = x[left] @ x[right].T >= cosine
        return pa.table({"key": np.concatenate([keys[left], keys[right]]),
                         "others": np.concatenate([linked @ copies[right], copies[left] @ linked])})

    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    rows = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return rows.groupBy("component", "low", "high").applyInArrow(meet, "key long, others long").groupBy("key").agg(
        F.sum("others").alias("others"))


def near_copies(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE,
                neighbours: int = NEIGHBOURS, recall: float = RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every vector's ``n_links``, ``component_id`` and whether it is ``kept``.

    Two vectors link from ``cosine`` on. A component is named for its smallest
    id, and only that vector is kept. Vectors that are null, empty or zero, or
    hold null or non-finite numbers, link with nothing, and so do vectors of
    different lengths. Equal vectors are compared once. Repeated rows count as
    vectors of their own; a row without an id has the lowest id.
    """
    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(batch["embedding"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(units, pa.binary()), pa.array([len(x or b"") // 8 for x in units], pa.int32())],
                ["id", "unit", "dim"])

    rows = vectors.select(row_id(vec_id).alias("id"), F.col(embedding).alias("embedding")).mapInArrow(
        normalize, "id long, unit binary, dim int")
    rows = stored(rows.withColumn("key", F.xxhash64("unit")), "vector-units")
    distinct = stored(rows.where("dim > 0").groupBy("key").agg(
        F.first("unit").alias("unit"), F.first("dim").alias("dim"), F.count("*").alias("copies"),
        F.min("id").alias("id")), "vector-keys")
    links = near_links(distinct, cosine, neighbours, recall, block_rows)
    parts = connected_components(links).withColumnRenamed("node", "key")
    members = stored(distinct.join(parts, "key"), "vector-members")
    names = members.groupBy("component").agg(F.min("id").alias("component_id"))
    found = members.join(count_links(members.select("component", "key", "copies", "unit"), cosine, block_rows), "key").join(
        names, "component").select("key", "others", "component_id")
    alone = distinct.select("key", "copies", F.col("id").alias("own"))
    df = rows.select("id", "dim", "key").join(alone.join(found, "key", "left"), "key", "left")
    component = F.when(F.col("dim") > 0, F.coalesce("component_id", "own")).otherwise(F.col("id"))
    return df.select("id", F.when(F.col("dim") > 0, F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(
        F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
