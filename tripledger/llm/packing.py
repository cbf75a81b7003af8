"""Pack documents of many sources into full training sequences.

Each source is a queue of documents. The queues are served in turn, and each
turn a queue is owed its share of one sequence; it is served once it is owed a
piece worth cutting, and what it is owed until then stays with it. A document
that is nearly served is finished, and its queue waits for longer afterwards. So
every stretch of the output has the sources in their target proportions.

To pack in parallel, every queue is cut into the same number of equal slices.
Slice k of all queues together has the overall proportions, so each slice is
packed by one task on its own. A document belongs to the slice in which it
starts; only very long ones are cut at the border. So documents of small sources
stay whole however many slices there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import attach, stored
from tripledger.llm.tokenizing import binary_column, encoder, task_encoder
from tripledger.llm.words import text_parts

WINDOW = 1024
SLICE_TOKENS = 1 << 21

#: Least tokens that a queue with more to give is served at once, and the end of a document that is not left for later.
LEAST_PIECE = 512

#: Tokens from which a document is cut between slices.
LONG = 1 << 16

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, source: str, text: str) -> DataFrame:
    """Every document's ids and its place among those of its source in the same part of the table."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), {}
        with task_encoder(tokenizer) as words:
            for batch in batches:
                for rows in text_parts(batch):
                    ids, starts = words.encode(rows["text"], end_id)
                    sizes, places = np.diff(starts), []
                    for name, size in zip(rows["source"].to_pylist(), sizes.tolist()):
                        places.append(before.get(name, 0))
                        before[name] = places[-1] + size
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"], rows["source"], pa.array([part] * len(rows), pa.int32()),
                         pa.array(places, pa.int64()), pa.array(sizes), binary_column(ids, starts)],
                        ["doc_id", "source", "part", "place", "n_tokens", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(
        encode, "doc_id long, source string, part int, place long, n_tokens long, ids binary"), "packing-ids")


def serve(queues: list[list[tuple]], owed: list[float], shares: list[float]) -> Iterator[tuple[int, int, int]]:
    """Deficit round-robin: yields (queue, item, tokens) in serving order until all queues are empty.

    An item is a tuple whose first value is its number of tokens.
    """
    turn = max(WINDOW, 8 * len(queues))
    waiting = {i: [0, 0] for i, queue in enumerate(queues) if queue}
    left = [sum(item[0] for item in queue) for queue in queues]
    while waiting:
        scale = turn / sum(shares[i] for i in waiting)
        for i in list(waiting):
            owed[i] += shares[i] * scale
            take = min(int(owed[i]), left[i])
            if take < min(LEAST_PIECE, left[i]):
                continue
            item, used = waiting[i]
            end, last = queues[i][item][0] - used, item
            while end < take:
                last += 1
                end += queues[i][last][0]
            if end - take < LEAST_PIECE:
                take = end
            owed[i] -= take
            left[i] -= take
            while take:
                now = min(take, queues[i][item][0] - used)
                yield i, item, now
                take, used = take - now, used + now
                if used == queues[i][item][0]:
                    item, used = item + 1, 0
            waiting[i] = [item, used]
            if not left[i]:
                del waiting[i]


def pack_slice(rows: pa.Table, itemsize: int) -> pa.Table:
    """The pieces of one slice."""
    rows = rows.sort_by([("source", "ascending"), ("stream_start", "ascending")])
    names, totals, owed = (rows[c].to_pylist() for c in ("source", "source_tokens", "owed"))
    docs, starts, sizes = (rows[c].to_pylist() for c in ("doc_id", "piece_start", "doc_tokens"))
    contents = [np.frombuffer(x.as_py(), f"<u{itemsize}").astype("<u4").tobytes() for x in rows["ids"]]
    queues: list[list[tuple]] = []
    first = []
    for i, name in enumerate(names):
        if not i or name != names[i - 1]:
            queues.append([])
            first.append(i)
        queues[-1].append((len(contents[i]) // 4, i))
    out: list[tuple] = []
    base, at = rows["slice"][0].as_py() << 20, 0
    served = [0] * len(names)
    for queue, item, size in serve(queues, [owed[i] for i in first], [totals[i] for i in first]):
        i = queues[queue][item][1]
        while size:
            now = min(size, WINDOW - at % WINDOW)
            begin = served[i]
            if out and out[-1][6] == i and at % WINDOW:
                last = out.pop()  # the queue was served twice in a row
                out.append((*last[:2], last[2] + now, *last[3:]))
            else:
                out.append((docs[i], starts[i] + begin, now, sizes[i], base + at // WINDOW, at % WINDOW, i, begin))
            served[i], at, size = begin + now, at + now, size - now
    columns = list(zip(*out))
    ids = [contents[i][4 * b: 4 * (b + n)] for n, i, b in zip(columns[2], columns[6], columns[7])]
    return pa.table([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", source: str = "source",
         text: str = "text") -> DataFrame:
    """Pack all documents; returns one row per piece.

    ``doc_id``, ``start`` and ``length`` name a piece of a document, whose
    ``doc_tokens`` include ``end_id``; ``sequence_id`` and ``offset`` say where
    it went; ``ids`` has its ids as little-endian u4. All sequences have 1,024
    ids but the last one of each slice. A null text has the end id only.
    Documents without a source form a queue. Repeated rows are packed one by
    one.
    """
    found = tokenized(docs, tokenizer, end_id, doc_id, source, text)
    parts = found.groupBy("source", "part").agg(F.sum("n_tokens").alias("part_tokens"))
    parts = stored(parts.select(
        "source", "part",
        (F.sum("part_tokens").over(Window.partitionBy("source").orderBy("part")) - F.col("part_tokens")).alias("first"),
        F.sum("part_tokens").over(Window.partitionBy("source")).alias("source_tokens"),
        F.col("part_tokens")), "packing-parts")
    total = parts.agg(F.sum("part_tokens")).first()[0] or 0
    slices = max(1, -(-total // SLICE_TOKENS))
    itemsize = encoder(tokenizer).dtype.itemsize
    exact = "decimal(19,0)"  # products of two such numbers do not overflow

    def slice_of(place: str):
        """The slice that has a place of the source's queue."""
        return F.expr(f"(CAST({place} + 1 AS {exact}) * CAST({slices} AS {exact}) - 1) div source_tokens")

    def slice_start(k: str):
        """Slice k starts at floor(tokens * k / slices)."""
        return F.expr(f"(CAST(source_tokens AS {exact}) * CAST({k} AS {exact})) div {slices}")

    df = attach(found, parts.drop("part_tokens"), ["source", "part"], F.length("source") + 64, "inner")
    df = df.withColumn("stream_start", F.col("first") + F.col("place"))
    cut = F.col("n_tokens") >= LONG
    stop = F.col("stream_start") + F.col("n_tokens")
    df = df.withColumn("slice", F.explode(F.sequence(
        slice_of("stream_start"), F.when(cut, slice_of("stream_start + n_tokens - 1")).otherwise(slice_of("stream_start")))))
    df = df.withColumn("slice_start", slice_start("slice")).withColumn(
        "begin", F.greatest(F.col("slice_start"), F.col("stream_start"))).withColumn(
        "end", F.when(cut, F.least(slice_start("slice + 1"), stop)).otherwise(stop))
    ideal = F.col("source_tokens") / F.lit(float(slices)) * F.col("slice")
    df = df.select(
        "slice", "source", "source_tokens", "doc_id", F.col("n_tokens").alias("doc_tokens"),
        F.col("begin").alias("stream_start"), (F.col("begin") - F.col("stream_start")).alias("piece_start"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ideal - F.col("slice_start"))).alias("owed"),
        F.substring("ids", (itemsize * (F.col("begin") - F.col("stream_start")) + 1).cast("int"),
                    (itemsize * (F.col("end") - F.col("begin"))).cast("int")).alias("ids"))
    return df.groupBy("slice").applyInArrow(lambda rows: pack_slice(rows, itemsize), PIECES)
