"""Token ids in compact binary segments.

A segment holds whole documents, about four megabytes of text. Its ids are cut into
blocks of 128. A block stores its smallest id once and the differences to it in
as many bits as nearly all of them need; the few larger ones go to an exception
list. An index of block starts lets a reader unpack any block alone.

Layout, little-endian: the magic ``TBL1``; counts of documents, ids, blocks and
exceptions (u4 each); document ids (i8) and lengths (u4); for each block its
start in the packed words (u4), minimum (u4) and bit width (u1); exception
positions (u4) and differences (u4); the packed words (u8).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import attach, row_id, stored, text_key
from tripledger.llm.tokenizing import binary_column, task_encoder
from tripledger.llm.words import text_parts

BLOCK = 128

#: Share of a block's differences that its bit width covers; the rest are exceptions.
COVERED = 0.98

MAGIC = b"TBL1"
SEGMENT_SCHEMA = "part int, segment int, n_ids long, data binary"


def pack_segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment; ``ids`` has the documents' ids one after the other."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.zeros(n_blocks * BLOCK, "<u8")
    blocks[: len(ids)] = ids
    blocks[len(ids):] = ids[-1] if len(ids) else 0
    blocks = blocks.reshape(n_blocks, BLOCK)
    low = blocks.min(axis=1) if n_blocks else np.zeros(0, "<u8")
    above = blocks - low[:, None]
    rank = int(np.ceil(COVERED * BLOCK)) - 1
    covered = np.partition(above, rank, axis=1)[:, rank] if n_blocks else low
    widths = np.searchsorted(1 << np.arange(33, dtype="<u8"), covered, side="right")
    exceptions = np.flatnonzero(above >= (np.uint64(1) << widths.astype("<u8"))[:, None])
    starts = np.concatenate([[0], np.cumsum(2 * widths)])
    packed = np.zeros(starts[-1], "<u8")
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        columns = np.ascontiguousarray((above[own] & np.uint64((1 << int(width)) - 1)).T)
        out = np.zeros((2 * width, len(own)), "<u8")
        for j in range(BLOCK):
            word, shift = divmod(j * int(width), 64)
            out[word] |= columns[j] << np.uint64(shift)
            if shift + width > 64:
                out[word + 1] |= columns[j] >> np.uint64(64 - shift)
        packed[starts[own][:, None] + np.arange(2 * width)] = out.T
    head = np.array([len(doc_ids), len(ids), n_blocks, len(exceptions)], "<u4")
    return b"".join([
        MAGIC, head.tobytes(), doc_ids.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(),
        starts[:-1].astype("<u4").tobytes(), low.astype("<u4").tobytes(), widths.astype("u1").tobytes(),
        exceptions.astype("<u4").tobytes(), above.ravel()[exceptions].astype("<u4").tobytes(), packed.tobytes()])


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths and ids of a segment."""
    if data[:4] != MAGIC:
        raise ValueError("not a segment of token blocks")
    n_docs, n_ids, n_blocks, n_exceptions = (int(x) for x in np.frombuffer(data, "<u4", 4, 4))
    at = 20

    def take(dtype: str, n: int) -> np.ndarray:
        nonlocal at
        got = np.frombuffer(data, dtype, n, at)
        at += got.nbytes
        return got

    doc_ids, lengths = take("<i8", n_docs), take("<u4", n_docs)
    starts, low, widths = take("<u4", n_blocks).astype("i8"), take("<u4", n_blocks), take("u1", n_blocks)
    positions, values = take("<u4", n_exceptions), take("<u4", n_exceptions)
    packed = take("<u8", (len(data) - at) // 8)
    above = np.zeros((n_blocks, BLOCK), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        words = np.ascontiguousarray(packed[starts[own][:, None] + np.arange(2 * width)].T)
        columns, mask = np.empty((BLOCK, len(own)), "<u4"), np.uint64((1 << width) - 1)
        for j in range(BLOCK):
            word, shift = divmod(j * width, 64)
            value = words[word] >> np.uint64(shift)
            if shift + width > 64:
                value |= words[word + 1] << np.uint64(64 - shift)
            columns[j] = value & mask
        above[own] = columns.T
    above.ravel()[positions] = values
    return doc_ids, lengths, (above + low[:, None]).ravel()[:n_ids]


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write segments in ascending order of the ids.

    The files under ``path`` are Parquet with one segment in a row, so any
    storage that Spark writes to will do. A null or empty text has the end id
    only. Rows without an id come first; rows that repeat one stand together.
    ``tokenizer`` is the content of a tokenizer file.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        with task_encoder(tokenizer) as words:
            for batch in batches:
                for rows in text_parts(batch):
                    ids, starts = words.encode(rows["text"], end_id)
                    data = pack_segment(rows["id"].to_numpy(), np.diff(starts), ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(ids)]),
                         pa.array([data], pa.binary())], ["part", "segment", "n_ids", "data"])
                    segment += 1

    rows = docs.select(row_id(doc_id).alias("id"), F.col(text).alias("text"), text_key(text).alias("text_key"))
    (rows.repartitionByRange("id", "text_key").sortWithinPartitions("id", "text_key").select("id", "text")
     .mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written segments: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` has the document's
    ids as little-endian u4.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, data in zip(*(batch[c].to_pylist() for c in ("part", "segment", "data"))):
                doc_ids, lengths, ids = unpack_segment(data)
                ends = np.cumsum(lengths, dtype="i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), part, "i4")), pa.array(np.full(len(ends), segment, "i4")),
                     pa.array(doc_ids), pa.array(ends - lengths), pa.array(lengths.astype("i8")),
                     binary_column(ids.astype("<u4"), np.append(0, ends))], ["part", "segment", "id", "inside", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids")).select(
        "part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    starts = segments.select("part", "segment", (F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")).alias("segment_start")).join(parts, "part")
    rows = segments.select("part", "segment", "data").mapInArrow(
        decode, "part int, segment int, id long, inside long, n_tokens long, ids binary")
    return attach(rows, stored(starts, "segment-starts"), ["part", "segment"], how="inner").select(
        "id", (F.col("part_start") + F.col("segment_start") + F.col("inside")).alias("start"), "n_tokens", "ids")
