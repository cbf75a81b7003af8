"""Rank documents for search queries by the terms they share.

Documents are turned into index segments: for every term that any query uses,
the documents of the segment that hold it and how often. Each query then reads
its terms one after the other, the rarest first, and adds what they give to one
accumulator per document. Once the terms that are left cannot lift a new
document over the k-th best one, no accumulator is added; those that exist are
updated with every remaining term, so all scores in the result are exact.

Every task keeps the k best documents of each query over all its segments, and
the best of all tasks are merged. Scores are whole numbers: a term's weight
falls with the number of documents that hold it, and its occurrences count the
less the more there are and the longer the document is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import stored
from tripledger.llm.words import PUNCTUATION, document_of, text_parts, word_hashes

TOP = 20

#: Share of a document's length that scores take into account, in percent.
LENGTH_PERCENT = 25

#: Words of documents in one index segment, and terms of the queries that are searched together.
SEGMENT_WORDS, QUERY_TERMS = 1 << 22, 1 << 20

_SEGMENT = "docs array<long>, lengths array<long>, terms array<int>, holders array<int>, places array<int>, times array<int>"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every query, in order."""
    for batch in batches:
        for part in text_parts(batch):
            terms, bounds = word_hashes(part["text"], lower=True, gaps=PUNCTUATION)
            yield pa.RecordBatch.from_arrays(
                [part["item_id"], part["item"], pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), pa.array(terms.view("i8")))],
                ["item_id", "item", "terms"])


def index_segments(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Index segments of ``docs`` (``id``, ``text``) for the terms in ``vocabulary`` (sorted hashes).

    A segment has its documents and their lengths, and for each term in
    ``terms`` the next ``holders`` entries of ``places`` (a document's number in
    the segment, ascending) and ``times``.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def segment(parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths, place, term, times = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(term, kind="stable")
        terms, holders = np.unique(term, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([x], pa.list_(kind)) for x, kind in [
                (ids, pa.int64()), (lengths, pa.int64()), (terms, pa.int32()), (holders, pa.int32()),
                (place[order], pa.int32()), (times[order], pa.int32())]],
            ["docs", "lengths", "terms", "holders", "places", "times"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_words = [], 0, 0
        for batch in batches:
            for part in text_parts(batch):
                words, bounds = word_hashes(part["text"], lower=True, gaps=PUNCTUATION)
                term = np.minimum(np.searchsorted(known.value, words), len(known.value) - 1)
                used = known.value[term] == words
                found, times = np.unique(document_of(bounds)[used] << 32 | term[used], return_counts=True)
                parts.append((part["id"].to_numpy(), np.diff(bounds), n_docs + (found >> 32), found & 0xFFFFFFFF, times))
                n_docs, n_words = n_docs + len(part), n_words + len(words)
                if n_words >= SEGMENT_WORDS:
                    yield segment(parts)
                    parts, n_docs, n_words = [], 0, 0
        if parts:
            yield segment(parts)

    return docs.mapInArrow(build, _SEGMENT)


def accumulate(postings: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores among which are the best ``k`` that reach ``floor``.

    ``postings`` has each term's documents (ascending) and what it gives them, in the order in which to read them.
    """
    rest = np.cumsum([0, *[int(gain.max()) for _, gain in reversed(postings)]])[::-1]
    score, chosen = np.zeros(n_docs, "i8"), None
    for (places, gain), left in zip(postings, rest[1:].tolist()):
        if chosen is None:
            score[places] += gain
            if left < floor or (n_docs > k and left < score.max() and left < np.partition(score, -k)[-k]):
                chosen = np.flatnonzero(score)
        else:
            at = np.minimum(np.searchsorted(places, chosen), len(places) - 1)
            score[chosen] += np.where(places[at] == chosen, gain[at], 0)
    chosen = np.flatnonzero(score) if chosen is None else chosen
    return chosen, score[chosen]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    if len(ids) > k:
        able = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[able], scores[able]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best ``k`` documents of each task for each of ``items``."""
    spark = docs.sparkSession
    terms = items["terms"].combine_chunks()
    vocabulary, code = np.unique(terms.flatten().to_numpy().view("u8"), return_inverse=True)
    queries = [np.unique(x, return_counts=True) for x in np.split(code, terms.offsets.to_numpy()[1:-1] - terms.offsets[0].as_py())]
    segments = stored(index_segments(docs, vocabulary), "search-index")
    n_docs, n_words = segments.agg(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0)).cast("long")),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    holders = np.zeros(len(vocabulary), "i8")
    for r in segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).groupBy("x.terms").agg(
            F.sum("x.holders").alias("n")).collect():  # one row for each term of the queries at most
        holders[r.terms] = r.n
    weight = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in holders.tolist()], "i8")
    shared = spark.sparkContext.broadcast((queries, weight, items.select(["item_id", "item"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight, names = shared.value
        best = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(queries)
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, terms, holders, places, times = (
                    batch[c][row].values.to_numpy().astype("i8") for c in ("docs", "lengths", "terms", "holders", "places", "times"))
                size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_docs // max(1, n_words)
                impact = 1_000_000_000 * times // (1000 * times + 12 * size[places])
                end = np.cumsum(holders)
                where = {t: slice(b - n, b) for t, n, b in zip(terms.tolist(), holders.tolist(), end.tolist())}
                for i, (own, repeats) in enumerate(queries):
                    order = np.argsort(-weight[own], kind="stable")
                    postings = [(places[where[t]], impact[where[t]] * w) for t, w in zip(
                        own[order].tolist(), (weight[own] * repeats)[order].tolist()) if t in where]
                    if postings:
                        floor = best[i][1][-1] if len(best[i][1]) == k else 1
                        found, score = accumulate(postings, len(ids), k, floor)
                        able = score >= floor
                        best[i] = _best(np.append(best[i][0], ids[found[able]]), np.append(best[i][1], score[able]), k)
        rows = pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]))
        if len(rows):
            names = names.combine_chunks().take(rows)
            yield pa.RecordBatch.from_arrays(
                [names["item_id"].combine_chunks(), names["item"].combine_chunks(),
                 *(pa.array(np.concatenate(x)) for x in zip(*best))], ["item_id", "item", "id", "score"])

    return segments.mapInArrow(search, "item_id long, item long, id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, with A to Z
    in lower case. Equal scores rank by ascending id. Documents that score
    nothing are left out, so a query without known terms has no rows. Equal
    rows of ``queries`` are one query, rows with one id and different texts are
    queries of their own. Null texts have no terms. Repeated documents are
    ranked one by one; a document without an id ranks before others of its
    score. Texts of any length are read whole; other columns are not read.
    Queries are searched in blocks, so that what every task gets is bounded.
    """
    first = -(2**63)
    items = queries.select(F.col(item_id).cast("long").alias("item_id"), F.col(query).alias("text")).distinct().withColumn(
        "item", F.xxhash64("item_id", "text"))
    items = stored(items.mapInArrow(_terms, "item_id long, item long, terms array<long>").where(F.size("terms") > 0), "search-items")
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(first)).alias("id"), F.col(text).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.size("terms").cast("long"))).first()[0] or 0) // QUERY_TERMS
    found = rows.sparkSession.createDataFrame([], "item_id long, item long, id long, score long")
    for block in range(blocks):
        some = items.where(F.pmod("item", F.lit(blocks)) == block).toArrow()
        if len(some):
            found = found.unionByName(_search_block(rows, some, k))
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("id", F.lit(first)).alias("doc_id"), "score")
