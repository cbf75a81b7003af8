"""Score documents by how much better a target model predicts them than a background model.

Both are word-pair models, one of the target documents, one of all others. They
share vocabulary and smoothing, and background counts are scaled to the size of
the target, so that smoothing weighs the same in both. A document's score is its
mean loss per word under the target model less that under the background model:
the lower, the more it resembles the target. A document is never scored by
counts of its own.

A word is predicted by how often it occurs, and by how often it follows the word
before it. Both losses are sums of terms that depend on one count each, so every
word and pair of the corpus can be counted where its occurrences meet, and only
the terms travel back to the documents. Common words and pairs occur in too many
documents for that: they are counted first and looked up where the texts are. A
sample decides which way an item goes, not what it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import attach, row_id, stored
from tripledger.llm.words import document_of, mixed, text_parts, word_hashes

#: Weight of the losses given the word before against those of the word alone.
PAIR_WEIGHT = 0.5

#: Occurrences that a word's followers are credited with before any is seen.
PRIOR = 4.0

#: One in so many documents is read to find common items: those in at least one of ``COMMON_SHARE`` documents.
SAMPLED, COMMON_SHARE = 16, 1000

#: Least word hashes kept to tell how many distinct words there are; exact up to this number.
LEAST_HASHES = 4096

#: Bits for the number of a text among those read together; the others of 64 are left for an item's key.
TEXT_BITS = 12

#: The key under which all words of a document are counted. Other keys are even for words and odd for pairs.
ALL, END = 0, 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are read together."""
    for batch in batches:
        for part in text_parts(batch):
            for first in range(0, len(part), 1 << TEXT_BITS):
                yield part.slice(first, 1 << TEXT_BITS)


def _items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and pairs of every text: number of the text, key and times, by key.

    A text's last pair has its end. Keys have 52 bits: among a million million
    items, one in 4,500 shares its key with another.
    """
    word, bounds = word_hashes(texts, lower=True)
    after = np.append(word[1:], np.zeros(min(1, len(word)), "u8"))
    after[bounds[1:][np.diff(bounds) > 0] - 1] = END
    kind, owner = np.uint64(1 << TEXT_BITS), document_of(bounds).astype("u8")
    free = ~np.uint64((2 << TEXT_BITS) - 1)
    items = np.sort(np.concatenate([mixed(word) & free | owner, mixed(mixed(word) + after) & free | kind | owner]))
    first = np.flatnonzero(np.append(True, items[1:] != items[:-1])[:len(items)])
    times, items, rows = np.diff(first, append=len(items)), items[first], np.flatnonzero(np.diff(bounds))
    return (np.concatenate([rows, (items & (kind - np.uint64(1))).astype("i8")]),
            np.concatenate([np.full(len(rows), ALL), (items >> np.uint64(TEXT_BITS)).astype("i8")]),
            np.concatenate([np.diff(bounds)[rows], times]))


def _common_items(rows: DataFrame) -> np.ndarray:
    """Sorted keys of the words and pairs that many documents of a sample share, and ``ALL``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            keys, n = np.unique(_items(part["text"])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).select("text")
    least = max(4, sample.count() // COMMON_SHARE)
    found = sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.union1d(found.select("key").toArrow()["key"].to_numpy(), [ALL])


def _place(keys: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each ``key`` stands in sorted ``keys``, and whether it does."""
    place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return place, keys[place] == key


def _count_common(rows: DataFrame, common: np.ndarray) -> tuple[np.ndarray, float]:
    """Target and other occurrences of the ``common`` items, and the number of distinct words."""
    keys = rows.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, least = np.zeros((2, len(keys.value)), "i8"), np.zeros(0, "i8")
        for part in _parts(batches):
            row, key, times = _items(part["text"])
            least = np.union1d(least, key[(key & 1 == 0) & (key != ALL)])[:LEAST_HASHES]
            place, known = _place(keys.value, key)
            target = part["target"].to_numpy(zero_copy_only=False)[row]
            for side, own in enumerate((known & target, known & ~target)):
                np.add.at(total[side], place[own], times[own])
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys.value[used], least])), pa.array([False] * len(used) + [True] * len(least)),
             *(pa.array(np.append(side[used], np.zeros(len(least), "i8"))) for side in total)], ["key", "least", "target", "other"])

    found = stored(rows.mapInArrow(count, "key long, least boolean, target long, other long"), "scoring-common")
    counts = np.zeros((2, len(common)), "i8")
    table = found.where("NOT least").groupBy("key").agg(F.sum("target").alias("target"), F.sum("other").alias("other")).toArrow()
    place, _ = _place(common, table["key"].to_numpy())
    counts[:, place] = table["target"].to_numpy(), table["other"].to_numpy()
    least = [r.key for r in found.where("least").select("key").distinct().orderBy("key").limit(LEAST_HASHES).collect()]
    return counts, float(len(least)) if len(least) < LEAST_HASHES else (LEAST_HASHES - 1) * 2.0**(64 - TEXT_BITS) / least[-1]


def _gain(log1p, pair, count, size: float):
    """By how much ``count`` occurrences elsewhere raise an item's logarithmic probability over none.

    For a word, that is as a word less what it costs its followers; for a pair, as that pair. Works on arrays and columns.
    """
    return pair * PAIR_WEIGHT * log1p(count * size / PRIOR) + (1 - pair) * (
        (1 - PAIR_WEIGHT) * log1p(count) - PAIR_WEIGHT * log1p(count / PRIOR))


def score(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``n_words``, ``target_loss``, ``background_loss`` and ``score``, their difference.

    ``target`` has the ids of the target documents. Losses are in nats per word.
    A document without words has no losses. Rows that repeat an id get the mean
    loss of all their words, each row scored by the counts of the others; so do
    rows without an id, which are never target documents. Texts of any length are
    read whole; other columns are not read; an empty table gives an empty result.
    """
    chosen = stored(target.select(F.col(doc_id).cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct().withColumn(
        "target", F.lit(True)), "scoring-target")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_id(doc_id).alias("id"), F.col(text).alias("text"))
    rows = attach(rows, chosen, ["doc_id"]).withColumn("target", F.coalesce("target", F.lit(False)))
    common = _common_items(rows)
    counts, size = _count_common(rows, common)
    total, other = (int(n) for n in counts[:, 0])  # ALL is the least key
    scale = total / other if total and other else 1.0
    shared = rows.sparkSession.sparkContext.broadcast((common, counts))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row's words and what its common items add, without the row's own occurrences."""
        common, counts = shared.value
        for part in _parts(batches):
            row, key, times = _items(part["text"])
            place, known = _place(common, key)
            row, key, times, place = row[known], key[known], times[known], place[known]
            words = np.bincount(row[key == ALL], times[key == ALL], len(part)).astype("i8")
            row, key, times, place = (x[key != ALL] for x in (row, key, times, place))
            own = part["target"].to_numpy(zero_copy_only=False)[row]
            gains = [np.bincount(row, times * _gain(np.log1p, key & 1, np.maximum(0, side[place] - times * mine) * by, size), len(part))
                     for side, mine, by in ((counts[0], own, 1.0), (counts[1], ~own, scale))]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["id"], part["target"], pa.array(words), *(pa.array(x.astype("f8")) for x in gains)],
                ["doc_id", "id", "target", "n_words", "target_gain", "other_gain"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row's other items; ``times`` is negative outside the target."""
        for part in _parts(batches):
            row, key, times = _items(part["text"])
            row, key, times = (x[~_place(shared.value[0], key)[1]] for x in (row, key, times))
            own = part["target"].to_numpy(zero_copy_only=False)[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), part["id"].take(pa.array(row)), pa.array(np.where(own, times, -times))], ["key", "id", "times"])

    everywhere = Window.partitionBy("key")
    sides = {"target": F.greatest("times", F.lit(0)), "other": F.greatest(-F.col("times"), F.lit(0))}
    found = rows.mapInArrow(rare, "key long, id long, times long").select("*", *[
        (F.sum(own).over(everywhere) - own).alias(f"{m}_count") for m, own in sides.items()])
    pair, times = F.col("key").bitwiseAND(F.lit(1)), F.abs("times")
    gains = found.where("target_count + other_count > 0").groupBy("id").agg(*[
        F.sum(times * _gain(F.log1p, pair, F.col(f"{m}_count") * F.lit(by), size)).alias(f"{m}_rare")
        for m, by in (("target", 1.0), ("other", scale))])
    lines = stored(rows.mapInArrow(
        look_up, "doc_id long, id long, target boolean, n_words long, target_gain double, other_gain double"), "scoring-rows")
    whole = lines.groupBy("id").agg(F.sum("n_words").alias("words"), *[F.sum(f"{m}_gain").alias(m) for m in ("target", "other")])
    df = lines.select("doc_id", "id", "n_words", F.col("target").alias("chosen")).join(whole.join(gains, "id", "left"), "id")

    def loss(m: str, n: int, by: float, own):
        left = F.lit(n) - F.when(own, F.col("words")).otherwise(0)
        known = (F.col(m) + F.coalesce(f"{m}_rare", F.lit(0.0))) / F.col("words")
        return F.when(F.col("words") > 0, (1 - PAIR_WEIGHT) * F.log(left * by + size + 1) + PAIR_WEIGHT * F.log(F.lit(size)) - known)

    return df.select("doc_id", "n_words", loss("target", total, 1.0, F.col("chosen")).alias("target_loss"),
                     loss("other", other, scale, ~F.col("chosen")).alias("background_loss")).withColumn(
        "score", F.col("target_loss") - F.col("background_loss"))
