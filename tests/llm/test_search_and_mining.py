"""Licence templates, ranked search and hard negatives against plain Python on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripledger.llm import hard_negatives, license_scan, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def as_pattern(template):
    """A template as a regular expression over words that each have a space behind them."""
    out = []
    for part in re.findall(r"\[|\]|<\d+>|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", template):
        out.append({"[": "(?:", "]": ")?"}.get(part) or (
            rf"(?:\S+ ){{0,{part[1:-1]}}}" if part[0] == "<" else re.escape(terms(part)[0]) + " "))
    return "".join(out)


@pytest.mark.parametrize("templates", [
    license_scan.NAMES,
    (("x", "a [b [c]] d"), ("y", "b <2> d"), ("z", "[a] b b"), ("free", "c <3> a [<1> d]"), ("one", "D")),
])
def test_templates_match_as_regular_expressions_do(spark, templates):
    rng = random.Random(4)
    words = sorted({w for _, t in templates for w in terms(re.sub(r"<\d+>", "", t))}) + ["other", "d\u00e9"]
    texts = [rng.choice(["", ", ", " - "]) + " ".join(rng.choices(words, k=rng.randrange(1, 40))).title() for _ in range(300)]
    texts += [None, "", "...", " ".join(rng.choices(words, k=30_000))]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    got = {r.doc_id: r for r in license_scan.find_licenses(docs.repartition(3), templates=templates).collect()}
    for i, text in enumerate(texts):
        own, want, covered = terms(text), [], set()
        for label, template in templates:
            pattern = re.compile(as_pattern(template))
            for start in range(len(own)):
                # The longest match: optional words are tried in every way by cutting the text behind each word.
                near = own[start:start + 12]
                ends = [n for n in range(1, len(near) + 1) if pattern.fullmatch("".join(w + " " for w in near[:n]))]
                if ends:
                    want.append((label, start, start + ends[-1]))
                    covered.update(range(start, start + ends[-1]))
        assert sorted(tuple(x) for x in got[i].matches) == sorted(want), text
        assert (got[i].n_words, got[i].n_covered) == (len(own), len(covered))


def test_notices_are_told_apart(spark):
    mit = re.sub(r"[\[\]]", "", dict(license_scan.NOTICES)["mit-text"]).replace("<12>", "the made-up authors")
    texts = ["This work is licensed under the GNU General Public License, version 3.", "licensed under CC BY-NC 4.0", mit,
             mit.replace("free of charge", "for a fee"), "Licensed under the Apache License, Version 2.0", "the license"]
    got = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: sorted({x.label for x in r.matches}) for r in got} == {
        0: ["gpl", "gpl-3.0"], 1: ["cc-by", "cc-by-nc-4.0"], 2: ["mit-text"], 3: [], 4: ["apache", "apache-2.0"], 5: []}


def ranked(docs, queries, k):
    """Every query's best documents by scoring all of them."""
    found = [(i, Counter(terms(t))) for i, t in docs]
    found = [(i, tf, sum(tf.values())) for i, tf in found if tf]
    total, out = sum(n for *_, n in found), []
    holders = Counter(t for _, tf, _ in found for t in tf)
    for item, query in queries:
        scores = []
        for i, tf, n in found:
            m = 75 + 25 * n * len(found) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holders[t] + 1)))
                                * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms(query) if t in tf), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return out


@pytest.mark.parametrize("segment_words, query_terms", [(1 << 22, 1 << 20), (500, 40)])
def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch, segment_words, query_terms):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", segment_words)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    rng = random.Random(9)
    words = [f"W{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(300)], k=rng.randrange(1, 60)))) for i in range(600)]
    docs += [(600 + i, docs[i][1]) for i in range(40)] + [(700, None), (701, ""), (702, "..."), (703, "w5 w250 " * 20_000)]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(30, "w1 w1 w299"), (31, None), (32, "unknown")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item long").repartition(4)
    items = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    got = ranked_search.search(table, items, k=7).collect()
    assert sorted(tuple(r) for r in got) == ranked(docs, queries, 7)


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 70), (133, 65, 97), (3, 200, 500)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(sum(shape))
    for top in (200, 2**29):
        a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("tile", [8192, 50])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "STRIP", 40)
    rng = np.random.default_rng(2)
    x = np.float32(rng.standard_normal((8, 12))[rng.integers(0, 8, 300)] + 0.4 * rng.standard_normal((300, 12)))
    x[250:260] = x[0]
    rows = [(i, v.tolist(), None if i % 41 == 5 else int(i * i % 4), "mine") for i, v in enumerate(x)]
    odd = [(900, None, 1, ""), (920, [], 1, ""), (940, [None] * 12, 1, ""), (960, [float("inf")] * 12, 1, ""), (None, rows[3][1], 1, "")]
    table = spark.createDataFrame(rows + rows[:30] + odd, "vec_id long, embedding array<float>, label int, key string").repartition(3)
    got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect()
    whole = {i: (np.floor(256 * np.array(v, "f8")).astype("i8"), label) for i, v, label, _ in rows if label is not None}
    want = []
    for a in (i for i in whole if i % 20 == 0):
        order = sorted((-int(whole[a][0] @ v), i) for i, (v, _) in whole.items() if i != a)
        for p, i in [(-s, i) for s, i in order if whole[i][1] == whole[a][1]][:5]:
            near = [(j, -s) for s, j in order if whole[j][1] != whole[a][1] and 80 * p <= -100 * s <= 100 * p][:5]
            want += [(a, i, rank, j, p, s) for rank, (j, s) in enumerate(near, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want) and len(want) > 100


def test_empty_tables_and_values_too_large(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert license_scan.find_licenses(docs).count() == 0
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    schema = "vec_id long, embedding array<double>, label string"
    assert hard_negatives.mine(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        hard_negatives.mine(spark.createDataFrame([(1, [1e300], "a")], schema), F.lit(True))
