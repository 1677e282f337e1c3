"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shopfloor.llm import embedding_dedup


@pytest.mark.parametrize("shard", [16_384, 150])
def test_links_and_components(spark, shard, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", shard)
    monkeypatch.setattr(embedding_dedup, "QUERY_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "QUERY_BLOCKS", 2)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 16))
    x[100:300] = x[0] + 0.1 * rng.normal(size=(200, 16))  # one large group of near copies
    x[300:310] = x[1]
    labels = [int(k) for k in rng.integers(0, 2, 700)]
    rows = [(k, [float(v) for v in x[k]], labels[k]) for k in range(700)]
    rows += [(800, None, 0), (801, [0.0] * 16, 0), (802, [float("nan")] * 16, 0), (803, [None] * 16, 0), (804, rows[1][1], None), (805, rows[1][1][:3], 0), (806, [], 0), (None, rows[0][1], 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    assert np.mean([found[k].n_links == near[k].sum() for k in range(700)]) > 0.99
    root = np.arange(700)
    for _ in range(20):
        root = np.minimum(root, np.where(near, root, 700).min(axis=1))
    assert [found[k].component_id for k in range(700)] == root.tolist()
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k in range(800, 807))
    assert (found[None].n_links, found[None].component_id) == (0, None)


def test_all_links_of_many_equal_vectors(spark):
    """Equal vectors all find each other; rows of one id are one vector."""
    x = np.random.default_rng(6).normal(size=(1_500, 8))
    x[200:1_400] = x[0]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)] + [(1_400, x[0].tolist(), 0), (1_401, x[1_401].tolist(), 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    partners = ((unit @ unit[0]) >= 0.93).sum() - 1
    assert {found[k].n_links for k in range(200, 1_400)} == {partners + 1}
    assert {found[k].component_id for k in range(200, 1_401)} == {found[0].component_id}


def test_tasks_hold_one_shard_and_one_block_of_queries(spark):
    """However many pieces a label has, they meet pair by pair."""

    def pieces(label, n, others):
        return [(label, 8, k, others, bytes([k])) for k in range(n)]

    def compare(shard, query):
        yield pa.table({"shard": [int.from_bytes(shard)], "block": [int.from_bytes(query)]})

    spec = "label int, length int, piece int, others int, data binary"
    shards = spark.createDataFrame(pieces(0, 3, 40) + pieces(1, 2, 2), spec)
    queries = spark.createDataFrame(pieces(0, 40, 3) + pieces(1, 1, 2), spec)  # the second block of label 1 is empty
    met = embedding_dedup.each_pair(shards, queries, compare, "shard long, block long")
    wanted = [(s, b) for s in range(3) for b in range(40)] + [(0, 0), (1, 0)]
    assert sorted((r.shard, r.block) for r in met.collect()) == sorted(wanted)


def test_rare_matches_in_other_shards_are_found():
    """Queries that mostly match nothing in a shard still find the few partners they have there."""
    rng = np.random.default_rng(7)
    x = np.repeat(rng.normal(size=(100, 48)), 40, axis=0) + 0.5 * rng.normal(size=(4_000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    queries = rng.normal(size=(1_000, 48))
    asking = np.setdiff1d(np.arange(1_000), np.linspace(0, 999, 32).astype(int))[::5]
    queries[asking] = x[asking * 4] + 0.02 * rng.normal(size=(len(asking), 48))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    graph = embedding_dedup.SmallWorld(x)
    graph.audit(0.93, 0.99)
    found = {(int(a), int(b)) for some, others, _ in graph.within(queries.astype(np.float32), 0.93) for a, b in zip(some, others, strict=True)}
    wanted = set(zip(*(k.tolist() for k in np.nonzero(queries @ x.T >= 0.93)), strict=True))
    assert len(found & wanted) >= 0.98 * len(wanted)
