"""Large groups of similar rows and repeated rows are spread over tasks without losing a link."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopfloor.llm import ngram_join, sharing
from shopfloor.llm.components import connected_components


@pytest.mark.parametrize("spread", [40, 150, 2_000])
def test_links_in_large_groups(spark, monkeypatch, spread):
    """Numbers link when they differ by at most 2: one component, several, or hardly any links."""
    monkeypatch.setattr(ngram_join, "GROUP_PIECE", 6)
    rng = random.Random(spread)
    groups = {1: rng.sample(range(spread), 40), 2: rng.sample(range(10_000, 10_000 + spread), 5), 3: [20_000]}

    def near(items):
        values = np.array([int(x) for x in items])
        return ngram_join._reached(len(values), lambda k: np.abs(values - values[k]) <= 2)

    members = spark.createDataFrame([(g, n) for g, nodes in groups.items() for n in nodes], "group long, node long")
    data = members.selectExpr("node", "cast(cast(node as string) as binary) data")
    found = connected_components(ngram_join._within_groups(members, data, near)).collect()
    wanted = {}
    for nodes in groups.values():
        before = None
        for n in sorted(nodes):
            wanted[n] = wanted[before] if before is not None and n - before <= 2 else n
            before = n
    alone = {n for n in wanted if list(wanted.values()).count(wanted[n]) == 1}
    assert {r.node: r.component for r in found} == {n: c for n, c in wanted.items() if n not in alone}


def test_repeated_rows_are_spread_over_blocks(spark, tmp_path):
    rows = spark.range(4_000).selectExpr("1L doc_id", "'the same text' text")
    rows.write.parquet(str(tmp_path / "rows"))
    for docs in (rows, spark.read.parquet(str(tmp_path / "rows")).selectExpr("doc_id", "upper(text) text")):
        blocks, n = sharing.in_blocks(docs, "text")
        sizes = [r["count"] for r in blocks.groupBy("block").count().collect()]
        assert blocks.columns == ["doc_id", "text", "block"]
        assert len(sizes) == n and max(sizes) < 2 * 4_000 / n


def test_rows_of_files_are_not_written_again(spark, tmp_path, monkeypatch):
    spark.range(10).selectExpr("id doc_id", "'a' text").write.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(sharing, "scratch_path", None)
    docs = spark.read.parquet(str(tmp_path / "rows"))
    keyed = docs.selectExpr("*", "struct(doc_id, _metadata.row_index) key").selectExpr("key", "text")
    assert sharing.in_blocks(keyed, "text")[0].count() == 10
