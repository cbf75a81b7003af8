"""Token files, packing and vector copies on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripledger.llm import packing, token_blocks, vector_dedup
from tripledger.llm.tokenizing import task_encoder, tokenizer_json
from tripledger.workspace import new_run_dir

TEXTS = ["Hello there, world.", None, "", "  two  spaces \n and lines　 ", "naïve café don't " * 400, "x" * 3000,
         *[f"document {i} " * (i % 40) for i in range(60)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part int").repartition(4)


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_a_task_leaves_no_words_in_its_worker():
    with task_encoder(tokenizer_json()) as words:
        words.encode(pa.array(["made up words of this test"]), 0)
        assert "words" in words
    assert not words


def test_token_blocks_round_trip(spark, docs, encoded):
    path = new_run_dir(spark, "test-blocks")
    token_blocks.write_token_blocks(docs, path, tokenizer_json(), 2)
    at = 0
    for r in token_blocks.read_token_blocks(spark, path).orderBy("id").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, encoded[r.id] + [2])
        at += r.n_tokens


@pytest.mark.parametrize("top", [1, 2, 900, 60_000, 2**32 - 1])
def test_segments_hold_any_ids(top):
    rng = np.random.default_rng(top % 1000)
    ids = rng.integers(0, top, 1000, dtype="u8")
    ids[::97] = top
    _, lengths, back = token_blocks.unpack_segment(token_blocks.pack_segment(np.arange(2), np.array([300, 700]), ids))
    assert lengths.tolist() == [300, 700] and (back == ids).all()


def test_packing_holds_every_token_once(docs, encoded):
    pieces = packing.pack(docs, tokenizer_json()).collect()
    found = {i: [] for i in range(len(TEXTS))}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: x + [0] for i, x in enumerate(encoded)}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(ends.values())[1:] == [1024] * (len(ends) - 1)


def test_queues_are_served_in_proportion():
    queues = [[(30_000, 0)], [(10_000, 0)]]
    got, total = [0, 0], 0
    for queue, _, size in packing.serve(queues, [0.0, 0.0], [3.0, 1.0]):
        got[queue] += size
        total += size
        assert abs(got[1] - total / 4) <= packing.WINDOW
    assert got == [30_000, 10_000]


def test_empty_tables(spark, docs):
    assert packing.pack(docs.limit(0), tokenizer_json()).count() == 0
    path = new_run_dir(spark, "test-blocks")
    token_blocks.write_token_blocks(docs.limit(0), path, tokenizer_json(), 2)
    assert token_blocks.read_token_blocks(spark, path).count() == 0
    assert vector_dedup.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_vector_copies(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    x = np.vstack([centres, centres[:5].repeat(6, axis=0) + 0.12 * rng.standard_normal((30, 16)), centres[:3]])
    rows = [(i, [float(v) for v in np.float32(row)]) for i, row in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16), (905, [1.0, 2.0])]
    got = {r.id: r for r in vector_dedup.near_copies(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), block_rows=block_rows).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in unit:
        label = np.where(linked, label, len(unit)).min(axis=1)
    assert [got[i].n_links for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(unit))] == label.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize("neighbours", [512, 16])
def test_near_copies_in_a_dense_topic(spark, neighbours):
    rng = np.random.default_rng(8)
    topic = np.sqrt(0.8) * np.eye(64)[0] + np.sqrt(0.2 / 63) * rng.standard_normal((4000, 64))
    copies = topic[:200] + 0.045 * rng.standard_normal((200, 64))
    x = np.float32(np.vstack([topic, copies]))
    got = {r.id: r.n_links for r in vector_dedup.near_copies(spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<float>"), neighbours=neighbours).collect()}
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1)[:, None]
    linked = np.flatnonzero((unit @ unit.T >= 0.9).sum(axis=1) > 1)
    assert len(linked) >= 300 and np.mean([got[i] > 0 for i in linked]) >= 0.99
