"""Remove passages that already stand in an earlier document.

Every window of 50 consecutive words has a hash that slides along the text. A
window that also starts in a document with a smaller id is repeated; repeated
windows that touch merge into one removal interval.

Most windows occur once, and those need not be counted one by one. Each window
is represented by the least hash among the 16-word runs inside it. Neighbouring
windows mostly share it, so there are few of them, and equal windows have equal
ones. Only windows whose representative occurs in several documents can be
repeated, and only these are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.storage import attach, row_id, stored, text_key
from tripledger.llm.words import document_of, inside_documents, mixed, text_parts, window_hashes, word_hashes

WINDOW = 50
RUN = 16

#: Changes the words' hashes for a second hash of every window; windows are equal if both are (96 bits).
SECOND = np.uint64(0x9E3779B97F4A7C15)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x


def _windows(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Of every window: number of its text, first word, representative and place; then the hashes of all words."""
    hashes, bounds = word_hashes(texts)
    inside = np.flatnonzero(inside_documents(bounds, width))
    if not len(inside):
        return inside, inside, inside, inside, hashes
    run = min(RUN, width)
    least = sliding_minimum(window_hashes(hashes, run), width - run + 1)
    owner = document_of(bounds)[inside]
    return owner, inside - bounds[owner], least[inside].view("i8"), inside, hashes


def repeated_intervals(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Word intervals to remove: ``id``, ``text_key``, ``firsts`` and ``lasts`` (exclusive), ascending.

    ``docs`` has ``id``, ``text_key`` and ``text``.
    """
    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                owner, _, least, *_ = _windows(part["text"], width)
                new = np.flatnonzero(np.diff(owner, prepend=-1) | (np.diff(least, prepend=0) != 0))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(owner[new])), part["text_key"].take(pa.array(owner[new])),
                     pa.array(least[new], pa.int64())], ["id", "text_key", "least"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                owner, first, least, place, hashes = _windows(part["text"], width)
                shared = part["shared"]
                hits = [np.zeros(0, "i8")]
                borders = np.searchsorted(owner, np.arange(len(part) + 1))
                for i in range(len(part)):
                    own = least[borders[i]:borders[i + 1]]
                    hits.append(borders[i] + np.flatnonzero(np.isin(own, shared[i].values.to_numpy())))
                at = np.concatenate(hits).astype("i8")
                window, check = (window_hashes(x, width)[place[at]] for x in (hashes, mixed(hashes ^ SECOND)))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(owner[at])), part["text_key"].take(pa.array(owner[at])),
                     pa.array(first[at], pa.int32()), pa.array(window.view("i8")),
                     pa.array((check >> np.uint64(32)).astype("u4").view("i4"))],
                    ["id", "text_key", "first", "window", "check"])

    keys = "id long, text_key long"
    runs = stored(docs.mapInArrow(represent, f"{keys}, least long"), "passage-runs")
    several = runs.groupBy("least").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = stored(runs.join(several.select("least"), "least").groupBy("id", "text_key").agg(
        F.collect_set("least").alias("shared")), "passage-shared")
    windows = stored(attach(docs, shared, ["id", "text_key"], 48 + 8 * F.size("shared"), "inner").mapInArrow(
        count, f"{keys}, first int, window long, check int"), "passage-windows")
    earliest = windows.groupBy("window", "check").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    repeated = windows.join(earliest.select("window", "check", "low"), ["window", "check"]).where("id > low").groupBy(
        "id", "text_key").agg(F.sort_array(F.collect_set("first")).alias("at"))
    apart = F.lit(width)
    return repeated.select(
        "id", "text_key",
        F.filter("at", lambda x, i: F.coalesce(x - F.get("at", i - 1) > apart, F.lit(True))).alias("firsts"),
        F.transform(F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) - x > apart, F.lit(True))),
                    lambda x: x + apart).alias("lasts"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             width: int = WINDOW) -> DataFrame:
    """Every document without the words that repeat an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``firsts`` and ``lasts`` (the
    removed word intervals, null if none) and ``kept_text``, the other words
    joined by single spaces. All windows are judged on the input. A null text
    has no words. Rows that repeat an id never remove each other's words; rows
    without an id share the lowest id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                n_words, n_removed, kept = [], [], []
                for body, firsts, lasts in zip(part["text"], part["firsts"], part["lasts"]):
                    words = (body.as_py() or "").encode().split()
                    n_words.append(len(words))
                    if firsts.is_valid:
                        keep = bytearray(b"\1") * len(words)
                        for a, b in zip(firsts.as_py(), lasts.as_py()):
                            keep[a:b] = bytes(b - a)
                        words = list(compress(words, keep))
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     part["firsts"], part["lasts"], pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "firsts", "lasts", "kept_text"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_id(doc_id).alias("id"),
                       text_key(text).alias("text_key"), F.col(text).alias("text"))
    intervals = stored(repeated_intervals(rows.select("id", "text_key", "text"), width), "passage-intervals")
    return attach(rows, intervals, ["id", "text_key"], 64 + 8 * F.size("firsts")).select(
        "doc_id", "text", "firsts", "lasts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, firsts array<int>, lasts array<int>, kept_text string")
