"""Join documents whose sets of word n-grams overlap nearly completely.

Documents and n-grams form a sparse incidence matrix; its product with its own
transpose has the overlap of every two documents. Most links come cheaply from
the product within groups of similar documents; an exact filter then finds the
pairs that no group brought together:

1. Documents with equal sets become one row.
2. Rows are grouped. Rows that share one of their 16 least n-gram hashes are
   compared by a short sketch with one of them, and those that agree anywhere
   near enough join its group.
3. In each group the product is added up over blocks of columns. Pairs whose
   sizes alone keep them below the threshold are left out. Groups larger than a
   block are first multiplied block by block, with some rows common to all
   blocks; then only rows outside the group's largest component still have to
   meet all others.
4. Two sets over the threshold differ in few n-grams. Dealt into more buckets
   than that, some buckets have the same content in both. Rows of different
   groups meet by these contents, and pairs with enough equal buckets are
   compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.components import block_components, connected_components
from tripledger.llm.storage import attach, row_id, stored, text_key
from tripledger.llm.words import mixed, text_parts, window_hashes, word_hashes

NGRAM = 5
THRESHOLD_PERCENT = 80

#: N-gram hashes by which a row finds others, and bytes in its sketch.
LEAST_HASHES, SKETCH = 16, 32

#: Equal sketch bytes from which two rows are compared in full; unrelated rows reach 8 once in 10**12 pairs.
SIMILAR = 8

#: Rows of one block, rows common to all blocks of a large group, and columns added up at once.
BLOCK_ROWS, COMMON_ROWS, BLOCK_COLUMNS = 2048, 64, 1024

#: Rows of a finished product that are held against the threshold at once.
STRIP_ROWS = 128

#: Bytes of text whose n-grams are made at once.
PART_BYTES = 1 << 20

#: Rows of short columns that one task takes.
TASK_ROWS = 32_768

_SKETCH_SEEDS = mixed(np.arange(1, SKETCH + 1, dtype="u8") * np.uint64(0xD6E8FEB86659FD93))


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer words has one for all of them."""
    hashes, bounds = word_hashes(texts, lower=True)
    grams = window_hashes(hashes, n)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(grams[a:b - n + 1] if b - a >= n else window_hashes(hashes[a:b], max(1, b - a)))


def _sketch(grams: np.ndarray) -> bytes:
    """For each of several random orders, the last byte of the least n-gram."""
    least = np.full(SKETCH, np.iinfo("u8").max, "u8")
    for part in (grams[i:i + 4096] for i in range(0, len(grams), 4096)):
        least = np.minimum(least, ((part ^ (part >> np.uint64(29)))[:, None] * (_SKETCH_SEEDS | np.uint64(1))).min(axis=0))
    return (mixed(least) & np.uint64(255)).astype("u1").tobytes()


def _bucket_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which a set shares enough with every set that it links with: key, scale, and how many are enough.

    Linked sets are on the same scale or on the next one, so each has keys for
    two. ``most`` is in how many n-grams two sets of a scale may differ; with a
    tenth more buckets than that, at least a tenth have equal content. A bucket
    without n-grams has no key. A set with so many of these that no shared key is
    certain adds its first n-grams by hash: two such sets share one of them.
    """
    size, step = len(grams), 100 / percent
    keys, scales, enough = [np.zeros(0, "u8")], [np.zeros(0, "i8")], [np.zeros(0, "i8")]
    first = math.floor(math.log(size) / math.log(step) + 1e-9) if size else 0
    for scale in (first, first + 1) if size else ():
        most = math.floor((100 - percent) / (100 + percent) * 2 * step ** (scale + 1) + 1e-6)
        if not most:
            continue  # only equal sets link
        buckets = most + 2 + most // 10
        bucket = (grams % np.uint64(buckets)).astype("i8")
        content = np.zeros(buckets, "u8")
        np.bitwise_xor.at(content, bucket, mixed(grams))
        used = np.unique(bucket)
        shared = buckets - most - (buckets - len(used))
        keys.append(mixed(content[used] + mixed(used.astype("u8") * np.uint64(1 << 20) + np.uint64(scale))))
        scales.append(np.full(len(used), scale))
        enough.append(np.full(len(used), max(1, shared)))
        if shared < 1:
            keys.append(grams[:size - -(-percent * size // 100) + 1])
            scales.append(np.full(len(keys[-1]), -1))
            enough.append(np.ones(len(keys[-1]), "i8"))
    return np.concatenate(keys), np.concatenate(scales), np.concatenate(enough)


def multiply(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Which rows overlap enough: 100 * common >= percent * all n-grams of both."""
    sizes = np.array([len(x) for x in rows], "f8")
    owner = np.repeat(np.arange(len(rows)), sizes.astype("i8"))
    columns, column = np.unique(np.concatenate(rows), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), "f4")  # exact up to 2**24 n-grams
    width = max(1, min(BLOCK_COLUMNS, (1 << 24) // len(rows)))
    for first in range(0, len(columns), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(rows), width), "f4")
        part[owner[a:b], column[a:b] - first] = 1
        used = np.flatnonzero(part.any(axis=1))
        common[np.ix_(used, used)] += part[used] @ part[used].T
    linked = np.zeros(common.shape, bool)
    for first in range(0, len(rows), STRIP_ROWS):
        strip = slice(first, first + STRIP_ROWS)
        able = 100 * np.minimum.outer(sizes[strip], sizes) >= percent * np.maximum.outer(sizes[strip], sizes)
        both = common[strip].astype("f8")
        linked[strip] = able & (100 * both >= percent * (np.add.outer(sizes[strip], sizes) - both))
    return linked


def _linked_rows(grams: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the rows of each block as the full product does."""
    def block(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["set"].to_numpy(), return_index=True)
        rows = [np.frombuffer(table["grams"][i].as_py(), "u8") for i in first.tolist()]
        label = block_components(multiply(rows, percent))
        other = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[other], "b": ids[label[other]]})

    return grams.groupBy(*keys).applyInArrow(block, "a long, b long")


def _found_elsewhere(chosen: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Each ``set`` of ``chosen`` that other groups have enough n-grams of, in whatever sets.

    A linked set has at least ``percent`` of its n-grams in one other set. Documents
    that share a passage and little else therefore leave here, one by one and unpaired.
    One half of the n-grams is looked up first, and the other half only of sets that
    do not miss too many by then.
    """
    def reader(half: int):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_parts(batch, limit=PART_BYTES):
                    found = [grams[grams % np.uint64(2) == half] for grams in ngram_sets(part["text"], n)]
                    sizes = np.array([len(grams) for grams in found])
                    own = pa.array(np.repeat(np.arange(len(part)), sizes))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view("i8")), *(part[c].take(own) for c in ("set", "group")),
                         pa.array(np.repeat(sizes, sizes))], ["gram", "set", "group", "grams"])
        return read

    texts = stored(attach(rows, chosen, ["id", "text_key"], F.lit(96), "inner").select("set", "text"), "ngram-texts")
    left = chosen.select("set", "group", "size", F.lit(0).cast("long").alias("missing"))
    for half in range(2):
        grams = stored(attach(texts, left, ["set"], how="inner").mapInArrow(
            reader(half), "gram long, set long, group long, grams long"), "ngram-half")
        elsewhere = stored(grams.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where(
            "low < high").select("gram", F.lit(1).alias("found")), "ngram-elsewhere")
        # Repeated rows have each n-gram as many times as there are rows.
        lacking = stored(attach(grams, elsewhere, ["gram"]).groupBy("set").agg(
            F.expr("(count(*) - count(found)) * max(grams) div count(*)").alias("more")), "ngram-lacking")
        left = stored(attach(left, lacking, ["set"]).withColumn("missing", F.col("missing") + F.coalesce("more", F.lit(0))).where(
            100 * F.col("missing") <= (100 - percent) * F.col("size")).drop("more"), "ngram-found")
    return left.select("set")


def _possible_pairs(sets: DataFrame, groups: DataFrame, rows: DataFrame, n: int, percent: int, block_rows: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different groups that have enough bucket contents in common.

    A content that many sets have is cut into blocks, and every two blocks meet in one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, limit=PART_BYTES):
                found = [_bucket_keys(grams, percent) for grams in ngram_sets(part["text"], n)]
                own = pa.array(np.repeat(np.arange(len(part)), [len(keys) for keys, *_ in found]))
                keys, scales, enough = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view("i8")), pa.array(scales), pa.array(enough), *(part[c].take(own) for c in ("set", "group", "size"))],
                    ["key", "scale", "enough", "set", "group", "size"])

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        key, one, group, size, scale, enough, block = (
            table[c].to_numpy() for c in ("key", "set", "group", "size", "scale", "enough", "block"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        i, found = np.arange(len(key)), [np.zeros((0, 4), "i8")]
        for step in range(1, len(key)):
            i = i[i + step < len(key)]
            i = i[key[i] == key[i + step]]
            if not len(i):
                break
            j = i + step
            able = (group[i] != group[j]) & (np.minimum(block[i], block[j]) == low) & (np.maximum(block[i], block[j]) == high)
            able &= 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
            x, y = i[able], j[able]
            found.append(np.column_stack([np.minimum(one[x], one[y]), np.maximum(one[x], one[y]), scale[x],
                                          np.maximum(enough[x], enough[y])]))
        a, b, scale, enough = np.concatenate(found).T
        return pa.table({"a": a, "b": b, "scale": scale, "enough": enough})

    placed = stored(attach(sets.select("set", "size", "one.*"), groups, ["set"]).withColumn(
        "group", F.coalesce("group", "set")), "ngram-placed")
    keys = attach(rows, placed, ["id", "text_key"], F.lit(96), "inner").mapInArrow(
        read, "key long, scale long, enough long, set long, group long, size long")

    def columns(df: DataFrame) -> DataFrame:
        """The contents that sets of different groups have."""
        return stored(df.groupBy("key").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("rows")).where("low < high").select(
            "key", F.ceil(F.col("rows") / block_rows).alias("blocks")), "ngram-columns")

    shared = stored(attach(keys, columns(keys).drop("blocks"), ["key"], how="inner"), "ngram-shared")
    # A set that has too few such contents links with none of the others, however many these are.
    able = stored(shared.groupBy("set", "scale").agg(F.count("*").alias("n"), F.max("enough").alias("least")).where(
        "n >= least").select("set", "scale"), "ngram-able")
    chosen = stored(attach(placed, able.select("set").distinct(), ["set"], how="inner"), "ngram-chosen")
    able = stored(attach(able, _found_elsewhere(chosen, rows, n, percent), ["set"], how="inner"), "ngram-able")
    shared = stored(attach(shared, able, ["set", "scale"], how="inner"), "ngram-shared")
    tasks = 1 + shared.count() // TASK_ROWS
    shared = attach(shared, columns(shared), ["key"], how="inner").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
    shared = shared.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    shared = shared.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    task = F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(tasks)))
    pairs = shared.withColumn("task", task).drop("blocks", "other").groupBy("task", "low", "high").applyInArrow(
        meet, "a long, b long, scale long, enough long")
    return pairs.groupBy("a", "b", "scale").agg(F.count("*").alias("n"), F.max("enough").alias("enough")).where(
        "n >= enough").select("a", "b").distinct()


def _compared(pairs: DataFrame, sets: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sets overlap enough."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, limit=PART_BYTES):
                content = pa.array([x.tobytes() for x in ngram_sets(part["text"], n)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["set"], content], ["set", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["one"], batch["two"]):
                x, y = np.frombuffer(x.as_py(), "u8"), np.frombuffer(y.as_py(), "u8")
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    ends = stored(sets.select("set", "one.*").join(ends, "set"), "ngram-ends")
    content = stored(attach(rows, ends, ["id", "text_key"], how="inner").mapInArrow(read, "set long, content binary"), "ngram-contents")
    one = content.select(F.col("set").alias("a"), F.col("content").alias("one"))
    two = content.select(F.col("set").alias("b"), F.col("content").alias("two"))
    return stored(pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(
        compare, "a long, b long").distinct(), "ngram-compared")


def join_by_ngrams(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = NGRAM,
                   percent: int = THRESHOLD_PERCENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every document's ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Two documents link when their sets of distinct n-grams share at least
    ``percent`` of all n-grams in either. Words are compared with A to Z in
    lower case. Documents without words link with nothing. One document of each
    component is kept. Repeated rows link like equal documents; ``text_key``
    tells rows with one id and different texts apart. A row without an id has
    the lowest id.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, limit=PART_BYTES):
                out = []
                for grams in ngram_sets(part["text"], n):
                    key = int(mixed(np.array([len(grams)], "u8") ^ np.bitwise_xor.reduce(mixed(grams)))[0]) if len(grams) else 0
                    out.append((len(grams), np.uint64(key).astype("i8"), grams[:LEAST_HASHES].view("i8"), _sketch(grams)))
                sizes, keys, least, sketches = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(least, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["id", "text_key", "n_shingles", "set", "least", "sketch"])

    def in_full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, limit=PART_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part["group"], part["blocks"], part["set"],
                     pa.array([x.tobytes() for x in ngram_sets(part["text"], n)], pa.binary())],
                    ["group", "blocks", "set", "grams"])

    rows = docs.select(row_id(doc_id).alias("id"), text_key(text).alias("text_key"), F.col(text).alias("text"))
    found = stored(rows.mapInArrow(
        summarize, "id long, text_key long, n_shingles long, set long, least array<long>, sketch binary"), "ngram-rows")
    sets = stored(found.where("n_shingles > 0").groupBy("set").agg(
        F.min(F.struct("id", "text_key")).alias("one"), F.first("n_shingles").alias("size"),
        F.first("least").alias("least"), F.first("sketch").alias("sketch")), "ngram-sets")

    # Sizes of linked sets differ by less than one step of this scale, so they meet in one of two classes.
    scale = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9)
    hashes = sets.select("set", F.explode("least").alias("gram"), scale.alias("scale"))
    hashes = hashes.select("set", "gram", F.explode(F.array("scale", F.col("scale") + 1)).alias("scale"))
    leaders = hashes.groupBy("gram", "scale").agg(F.min("set").alias("leader"), F.max("set").alias("last")).where(
        "leader < last").drop("last")
    pairs = stored(hashes.join(leaders, ["gram", "scale"]).where("set <> leader").select("set", "leader").distinct(),
                   "ngram-pairs")
    sketches = sets.select("set", "sketch")
    pairs = attach(pairs, sketches, ["set"], F.lit(96)).withColumnRenamed("sketch", "own")
    pairs = attach(pairs, sketches.withColumnRenamed("set", "leader"), ["leader"], F.lit(96))
    equal = F.aggregate(F.sequence(F.lit(1), F.lit(SKETCH)), F.lit(0), lambda total, i: total + F.when(
        F.substring("own", i, F.lit(1)) == F.substring("sketch", i, F.lit(1)), 1).otherwise(0))
    groups = connected_components(pairs.where(equal >= SIMILAR).select(F.col("set").alias("a"), F.col("leader").alias("b")))
    groups = stored(groups.withColumnsRenamed({"node": "set", "component": "group"}), "ngram-groups")

    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    members = stored(sets.select("set", "one.*").join(groups, "set").join(blocks, "group"), "ngram-members")
    grams = stored(attach(rows, members, ["id", "text_key"], F.lit(96), "inner").mapInArrow(
        in_full, "group long, blocks long, set long, grams binary"), "ngram-grams")
    spread = F.shiftrightunsigned(F.xxhash64("set"), 1)
    common = (F.col("blocks") > 1) & (F.pmod(spread, F.col("blocks") * block_rows) < COMMON_ROWS)
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    links = stored(_linked_rows(grams.withColumn("block", F.explode(
        F.when(common, everywhere).otherwise(F.array(F.pmod(spread, "blocks"))))), ["group", "block"], percent), "ngram-links")

    large = stored(grams.where("blocks > 1").select("group", "set").distinct(), "ngram-large")
    if not large.isEmpty():
        links = links.unionByName(_outside_largest(grams.where("blocks > 1"), large, links, percent, block_rows))
    pairs = stored(_possible_pairs(sets, groups, rows, n, percent, block_rows), "ngram-possible")
    if not pairs.isEmpty():
        links = links.unionByName(_compared(pairs, sets, rows, n, percent))
    parts = connected_components(links).withColumnsRenamed({"node": "set", "component": "part"})
    member = found.select("id", "text_key", "n_shingles", "set").join(parts, "set", "left").withColumn(
        "part", F.coalesce("part", "set"))
    row = F.struct("id", "text_key")
    first = member.where("n_shingles > 0").groupBy("part").agg(F.min(row).alias("first"))
    return member.join(first, "part", "left").withColumn(
        "first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(row)).select(
        "id", "text_key", "n_shingles", F.col("first.id").alias("component_id"), (F.col("first") == row).alias("kept"))


def _outside_largest(grams: DataFrame, large: DataFrame, links: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Links between the rows outside the largest component of each large group and all its rows."""
    parts = connected_components(links).withColumnsRenamed({"node": "set", "component": "part"})
    placed = large.join(parts, "set", "left").withColumn("part", F.coalesce("part", "set"))
    largest = placed.groupBy("group", "part").count().groupBy("group").agg(F.max_by("part", "count").alias("largest"))
    outside = placed.join(largest, "group").where("part <> largest").select("group", "set")
    strips = outside.groupBy("group").agg(F.ceil(F.count("*") / block_rows).alias("strips"))
    rows = grams.join(strips, "group")
    spread = F.shiftrightunsigned(F.xxhash64("set"), 1)
    strip, block = F.pmod(spread, "strips"), F.pmod(spread, "blocks")
    all_rows = rows.withColumn("strip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1))).withColumn(
        "block", block)
    own = rows.join(outside, ["group", "set"], "left_semi").withColumn("strip", strip).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return _linked_rows(all_rows.unionByName(own), ["group", "strip", "block"], percent)
