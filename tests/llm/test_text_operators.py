"""Text operators against plain Python over small made-up documents."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripledger.llm import host_rules, line_dedup, lm_scoring, mixing, ngram_join, passages, secret_scan
from tripledger.llm.components import block_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [" ".join(f"w{i * 7 % 101}x{i % 13}" for i in range(k, k + 120)) for k in range(0, 900, 90)]
NOTICE = "All rights reserved by the made-up company of this test"

#: Made-up documents: copies, near copies, shared lines and passages, and odd rows.
TEXTS = [
    *PROSE, PROSE[0], PROSE[1].upper(), PROSE[2] + " one more word", "start " + PROSE[3][: len(PROSE[3]) // 2],
    *[f"{NOTICE}\nbody number {i}\n  {NOTICE.lower()} \n" for i in range(6)], "same words " * 60, "a\tb\x0bc\r\nd",
    None, "", " \n ", "short", "naïve café # $ % |", "x" * 5000, " ".join(f"long{i}" for i in range(30_000)),
]
ROWS = [(i, t, None if i % 5 == 0 else f"host{i % 3}", -1, "mine") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, source string, id long, kept string"  # two names that operators use themselves


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_repeated_passages(docs):
    seen, want = set(), {}
    for i, text, *_ in ROWS:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_a_block_of_rows_takes_little_more_memory_than_its_product():
    rows = [np.arange(i // 2, i // 2 + 20, dtype="u8") for i in range(2048)]
    tracemalloc.start()
    linked = ngram_join.multiply(rows, 80)
    label = block_components(linked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * 4 * len(rows) ** 2
    assert linked[0, :8].tolist() == [True] * 6 + [False] * 2 and not label.any()


@pytest.mark.parametrize("block_rows", [2048, 2])
def test_ngram_components(docs, block_rows):
    sets = []
    for _, text, *_ in ROWS:
        words = WORD.findall(ascii_lower(text or ""))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = ngram_join.join_by_ngrams(docs, n=4, percent=85, block_rows=block_rows).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert sum(r.kept for r in got) == len(set(label))


@pytest.mark.parametrize("block_rows", [2048, 50])
def test_near_copies_made_of_common_passages_link(spark, block_rows):
    # Made-up forms: every passage is in about a hundred documents, and only the copies share most of theirs.
    rng = random.Random(3)
    passages = [" ".join(f"p{k}w{j}" for j in range(30)) for k in range(40)]
    forms = [" ".join(rng.sample(passages, 10)) for _ in range(400)]
    rows = list(enumerate(forms + [f"{x} signed by number {i}" for i, x in enumerate(forms[::10])]))
    got = ngram_join.join_by_ngrams(
        spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85, block_rows=block_rows).collect()
    assert {r.id: r.component_id for r in got} == {i: i if i < 400 else 10 * (i - 400) for i, _ in rows}


def test_a_common_passage_alone_pairs_no_documents(spark, monkeypatch):
    # Made-up documents: a third of each is one passage that all have, the rest is its own; the last ten are near copies.
    passage = " ".join(f"common{j}" for j in range(50))
    texts = [f"{passage} " + " ".join(f"own{i}x{j}" for j in range(100 + i % 20)) for i in range(300)]
    rows = list(enumerate(texts + [f"{x} end" for x in texts[:10]]))
    paired, find = [], ngram_join._possible_pairs
    monkeypatch.setattr(ngram_join, "_possible_pairs", lambda *args: paired.append(find(*args)) or paired[-1])
    got = ngram_join.join_by_ngrams(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in got} == {i: i % 300 for i, _ in rows}
    assert paired[0].isEmpty()


def test_sets_that_miss_too_many_ngrams_leave_halfway(spark, monkeypatch):
    # Made-up documents: half of each is one passage that all have, the rest is its own. The last ones are a near
    # copy in another group, whose row is repeated, and two short texts that differ in one n-gram.
    passage = " ".join(f"common{j}" for j in range(60))
    texts = [f"{passage} " + " ".join(f"own{i}x{j}" for j in range(60)) for i in range(100)]
    texts += [f"{texts[0]} end", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    sets = [{tuple(words[k:k + 4]) for k in range(len(words) - 3)} for words in map(str.split, texts)]
    rows = [(i, i, x) for i, x in enumerate(texts)] + [(100, 100, texts[100])] * 2
    looked_up, store = [], ngram_join.stored

    def counted(df, label):
        kept = store(df, label)
        looked_up.append(kept.count() if "gram" in kept.columns and "set" in kept.columns else 0)
        return kept

    monkeypatch.setattr(ngram_join, "stored", counted)
    chosen = spark.createDataFrame([(i, len(x), i, i, i) for i, x in enumerate(sets)],
                                   "set long, size long, id long, text_key long, group long")
    got = ngram_join._found_elsewhere(chosen, spark.createDataFrame(rows, "id long, text_key long, text string"), 4, 85)
    assert sorted(r.set for r in got.collect()) == [0, 100, 101, 102]
    assert 0 < sum(looked_up) < 0.7 * sum(map(len, sets))


def test_shared_lines(docs):
    def key(line):
        return ascii_lower(line.strip(" \t\n\x0b\f\r"))

    owners = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    want = {}
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(owners[key(x)]) < 5 or max(owners[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = line_dedup.drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_shared_lines_of_repeated_rows(spark):
    rows = [(i, f"{NOTICE}\nbody {i}\n{NOTICE}") for i in range(6)]
    docs = spark.createDataFrame(rows + rows[:3] + [(2, "another text")], "doc_id long, text string")
    got = sorted(line_dedup.drop_shared_lines(docs).select("row.doc_id", "n_dropped", "kept_text").collect())
    assert got == sorted([(i, 2, f"body {i}") for i in (0, 0, 1, 1, 2, 2, 3, 4)] + [(5, 0, rows[5][1]), (2, 0, "another text")])


def test_host_measures_and_verdicts(docs, spark):
    got = {r.doc_id: r for r in host_rules.judge(docs).select("row.doc_id", "*").drop("row").collect()}
    for i, text, *_ in ROWS:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated)), i
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    symbols = " ".join(f"{x} #" for x in PROSE[5].split())
    rows = [(i, symbols if i < 40 or i == 99 else PROSE[6], "bad" if i < 50 else "good") for i in range(100)]
    kept = {r.doc_id for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .where("kept").select("row.doc_id").collect()}
    assert kept == set(range(40, 100))  # the hint counts on the bad host only, and clean documents stay there too


def test_host_verdicts_follow_from_the_rates(spark):
    # Made-up documents: hosts differ in how many of their documents are full of symbols or repeat a line.
    rng, rows = random.Random(11), []
    for host, (symbols, repeats) in {"a": (0.02, 0.02), "b": (0.05, 0.3), "c": (0.2, 0.02), None: (0.03, 0.03)}.items():
        for _ in range(60):
            lines = rng.choice(PROSE[:9]).replace(" ", "\n", 3).split("\n")
            lines += [lines[0]] * 3 if rng.random() < repeats else []
            rows.append((len(rows), "\n".join(lines) + " # $" * (10 if rng.random() < symbols else 0), host))
    failed = []
    for _, text, _ in rows:
        lines, n = text.split("\n"), len(WORD.findall(text))
        failed.append((len(re.findall(r"[#*$%&|<>]", text)) * 10 > n, (len(lines) - len(set(lines))) * 10 > 3 * len(lines)))
    hosts = sorted({r[2] for r in rows}, key=str)
    enforced = set()
    for rule in (0, 1):
        rates = [[f[rule] for f, r in zip(failed, rows) if r[2] == h] for h in hosts]
        mean = sum(map(sum, rates)) / len(rows)
        spread = sum((sum(x) / len(x) - mean) ** 2 for x in rates) / len(rates)
        weight = min(max(mean * (1 - mean) / spread - 1, host_rules.LEAST_WEIGHT), host_rules.MOST_WEIGHT)
        for host, x in zip(hosts, rates):
            rate = (sum(x) + mean * weight) / (len(x) + weight)
            if rate - 2 * math.sqrt(rate * (1 - rate) / (len(x) + weight + 1)) > mean:
                enforced.add((host, rule))
    assert enforced == {("b", 1), ("c", 0)}
    got = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).select(
        "row.doc_id", "n_dup_lines", "base_failed", "kept").collect()}
    for (i, text, host), own in zip(rows, failed):
        assert got[i].n_dup_lines == len(text.split("\n")) - len(set(text.split("\n")))
        assert got[i].kept == (not got[i].base_failed and not any(own[rule] and (host, rule) in enforced for rule in (0, 1)))


@pytest.mark.parametrize("block_words", [mixing.BLOCK_WORDS, 300])
def test_mix_meets_targets_and_repeats_itself(docs, monkeypatch, block_words):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block_words)
    columns = ["row.doc_id", "row.source", "size", "source_size", "target", "taken"]
    run = [sorted(mixing.mix(docs).select(*columns).collect(), key=lambda r: r[0]) for _ in range(2)]
    assert run[0] == run[1] and len(run[0]) == len(ROWS)
    taken, target = Counter(), {}
    for _, source, size, source_size, goal, own in run[0]:
        assert own <= 3 * size and goal <= 3 * source_size
        taken[source] += own
        target[source] = goal
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in run[0]))


def test_secrets(spark):
    # Credentials made up for the test.
    texts = ['password = "hunter2hunter2" x', "Token:short secret: ABCDEFGH12345678", "AKIA" + "Q7" * 8 + " AKIA12",
             "é deadbeefdeadbeef00, token: \n abcdefghijklmnop", None, "", "-----BEGIN RSA PRIVATE KEY-----"]
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in secret_scan.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: [("assign", 0, 26)], 1: [("assign", 12, 36)], 2: [("access", 0, 20)], 3: [("hex", 2, 20)],
                   4: [], 5: [], 6: [("private_key", 0, 31)]}


def test_secrets_match_regular_expressions(spark):
    # Text made up for the test, from parts of credentials in any order.
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "AKIA", "Q7X9", "deadbeef",
             "0123456789abcdef", "\n", ",", "é", "-----", "BEGIN ", "RSA ", "PRIVATE KEY", "ghp_", "xoxb-", "aB3" * 12, "_", "z"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    texts += ["-----BEGIN RSA PRIVATE KEY-----" * 3, "token=" * 30_000, "token" + " " * 200_000 + ":" + "a" * 300_000, "é0f" * 100_000]
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16),
             ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
             ("repo_token", r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 0), ("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0)]
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in secret_scan.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(rules)
                      for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least)
        assert got[i] == [(rules[k][0], a, b) for a, k, b in want]
        seen.update(k for _, k, _ in want)
    assert len(seen) == len(rules)


def test_scores_tell_held_out_documents_apart(spark):
    def text(kind, i):
        return " ".join(f"{kind if j % 3 else 'both'}{(i * 31 + j * j) % 40}" for j in range(80))

    rows = [(i, text("good" if i % 2 else "other", i)) for i in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 AND doc_id < 100").select("doc_id")
    got = {r.doc_id: r.score for r in lm_scoring.score(docs, target).collect()}
    assert got[500] is None and got[501] is None
    held_out = range(100, 200)
    assert max(got[i] for i in held_out if i % 2) < min(got[i] for i in held_out if not i % 2)


@pytest.mark.parametrize("common_share", [lm_scoring.COMMON_SHARE, 10**9])
def test_scores_match_two_models_without_the_document(spark, monkeypatch, common_share):
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", common_share)
    monkeypatch.setattr(lm_scoring, "SAMPLED", 1 if common_share > 10**6 else 3)
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randrange(1, 30))) + f" only{i} {i % 20}" for i in range(80)]
    texts += [None, "", texts[3], "A b"]
    target = set(range(0, 80, 3))
    words = [WORD.findall(ascii_lower(t or "")) for t in texts]
    items = [Counter([(w,) for w in own] + list(zip(own, [*own[1:], None]))) for own in words]
    size = len({w for own in words for w in own})
    scale = sum(len(words[i]) for i in target) / sum(len(w) for i, w in enumerate(words) if i not in target)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, target int").repartition(3)
    got = {r.doc_id: r for r in lm_scoring.score(docs, docs.where(docs.doc_id.isin(target))).collect()}
    for i, own in enumerate(words):
        losses = []
        for inside, by in ((True, 1.0), (False, scale)):
            others = [k for k in range(len(texts)) if k != i and (k in target) == inside]
            count = sum((items[k] for k in others), Counter())
            total, prior = sum(len(words[k]) for k in others) * by, lm_scoring.PRIOR
            loss = 0.0
            for w, after in zip(own, [*own[1:], None]):
                alone = (count[w,] * by + 1) / (total + size + 1)
                then = (count[w, after] * by + prior / size) / (count[w,] * by + prior)
                loss -= (1 - lm_scoring.PAIR_WEIGHT) * math.log(alone) + lm_scoring.PAIR_WEIGHT * math.log(then)
            losses.append(loss / len(own) if own else None)
        assert got[i].n_words == len(own)
        assert [got[i].target_loss, got[i].background_loss] == (pytest.approx(losses) if own else losses)


def test_scores_know_the_words_of_a_small_target(spark):
    # Made-up texts: the target has under 1% of all words, and one in 600 of its words is its own.
    common = [" ".join(f"both{(i * 31 + j * j) % 40}" for j in range(600)) for i in range(600)]
    rows = [(i, f"{x[6:]} special" if i < 4 else x) for i, x in enumerate(common)]
    rows += [(900, "special special"), (901, "unseen unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(docs, docs.where("doc_id < 4").select("doc_id")).collect()}
    assert got[900] < got[901] - 0.1


@pytest.mark.parametrize("run", [
    passages.remove_repeated_passages, ngram_join.join_by_ngrams, line_dedup.drop_shared_lines, host_rules.judge,
    mixing.mix, secret_scan.find_secrets, lambda d: lm_scoring.score(d, d.select("doc_id"))])
def test_empty_tables_and_repeated_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, None, None, None, None)] * 2 + [(3, PROSE[0], "s", 0, "")] * 3 + [(3, PROSE[4], "s", 0, "")]
    assert run(spark.createDataFrame(odd, SCHEMA)).count() == 6
