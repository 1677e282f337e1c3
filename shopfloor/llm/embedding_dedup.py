"""Near duplicates among embeddings, found with navigable small-world graphs.

Vectors are compared only with vectors of the same label. Each label is cut
into shards of bounded size with a graph each, and every vector queries every
shard of its label. Equal vectors are one node. Each graph is audited with a
sample of its own vectors, which sets the beam for its queries. Beams widen while
they may still miss matches; where one would cost more than comparing all
vectors of the shard, all are compared.
Matches near the limit are confirmed by cosine in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components, local_roots
from shopfloor.session import cut_lineage

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
QUERY_BLOCKS = 64  # least number of query blocks of a label, as far as it has QUERY_ROWS for each
AUDITED = 256
EXACT_ROWS = 64
CONFIRMED = 1 << 14
_SLACK = 1e-3  # single precision error allowed before the exact comparison


class SmallWorld:
    """Hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 48):
        n = len(vectors)
        self.vectors = vectors.astype(np.float32)
        chance = np.random.default_rng(n).random(n)
        level = np.floor(-np.log(1 - chance) / np.log(links)).astype(int)
        order = np.argsort(-level, kind="stable")  # nodes of the upper layers first
        self.layers: list[tuple[int, np.ndarray]] = []  # from the top; size and neighbours of the first nodes in order
        self.order, self.links = order, links
        self.beam, self.widest = 16, n // (2 * links)
        self.vectors = self.vectors[order]
        for height in range(level.max(initial=0), -1, -1):
            size = int((level >= height).sum())
            graph = np.full((size, 2 * links), -1, np.int64)
            self.layers.append((size, graph))
            at = 0
            while at < size:
                batch = np.arange(at, min(size, max(64, 2 * at), at + QUERY_ROWS))
                self._insert(graph, batch, beam)
                at = int(batch[-1]) + 1

    def _insert(self, graph: np.ndarray, batch: np.ndarray, beam: int) -> None:
        """Link a batch to its nearest nodes among the earlier ones and within the batch."""
        own = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(own, -2)
        near, ids = own, np.broadcast_to(batch, own.shape)
        if batch[0]:
            found, likeness = self.search(self.vectors[batch], beam, until=int(batch[0]))
            near, ids = np.concatenate((likeness, own), axis=1), np.concatenate((found, ids), axis=1)
        best = np.argsort(-near, axis=1, kind="stable")[:, : self.links]
        target, value = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
        source = np.repeat(batch, best.shape[1]).reshape(best.shape)
        good = (value > -2) & (target >= 0)
        a, b, v = source[good], target[good], value[good]
        ends, others, values = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((v, v))
        # Old neighbours compete with new ones for the places of a node; its nearest stay, with a few random old ones kept for reach.
        touched = np.unique(ends)
        old = graph[touched]
        at, slot = np.nonzero(old >= 0)
        ends, others = np.concatenate((ends, touched[at])), np.concatenate((others, old[at, slot]))
        values = np.concatenate((values, np.einsum("ij,ij->i", self.vectors[touched[at]], self.vectors[old[at, slot]])))
        _, first = np.unique(ends * len(self.vectors) + others, return_index=True)
        ends, others, values = ends[first], others[first], values[first]
        rank = np.lexsort((-values, ends))
        ends, others = ends[rank], others[rank]
        place = np.arange(len(ends)) - np.searchsorted(ends, ends)
        spread = place >= 2 * self.links
        place[spread] = self.links + (others[spread] * 7919 + ends[spread]) % self.links
        graph[touched] = -1
        graph[ends, place] = others

    def search(self, queries: np.ndarray, beam: int, until: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nodes nearest to each query and their cosines, best first, -1 where a beam is not full."""
        until = len(self.vectors) if until is None else until
        rows = np.arange(len(queries))[:, None]
        ids = np.zeros((len(queries), 1), np.int64)
        cosine = (queries @ self.vectors[0])[:, None]
        for size, graph in self.layers:
            last = size >= until
            width = beam if last else 4
            seen = np.zeros((len(queries), min(size, until) + 1), bool)  # the last column takes the -1
            seen[rows, ids] = True
            seen[:, -1] = True
            fresh = np.ones(ids.shape, bool)
            live = np.arange(len(queries))
            while len(live):
                open_ = np.where(fresh[live], cosine[live], -3)
                pick = open_.argmax(axis=1)
                going = open_[np.arange(len(live)), pick] > -2
                live, pick = live[going], pick[going]
                if not len(live):
                    break
                fresh[live, pick] = False
                around = graph[ids[live, pick]]
                around = np.where(around < min(size, until), around, -1)
                new = ~seen[live[:, None], around]
                seen[live[:, None], around] = True
                value = np.where(new, np.einsum("ijk,ik->ij", self.vectors[around], queries[live]), -3)
                if cosine.shape[1] < width + graph.shape[1]:
                    pad = ((0, 0), (0, width + graph.shape[1] - cosine.shape[1]))
                    ids, cosine, fresh = np.pad(ids, pad, constant_values=-1), np.pad(cosine, pad, constant_values=-3), np.pad(fresh, pad)
                ids[live, width:], cosine[live, width:], fresh[live, width:] = around, value, new
                rank = np.argsort(-cosine[live], axis=1, kind="stable")
                for array in (ids, cosine, fresh):
                    array[live] = np.take_along_axis(array[live], rank, 1)
                cosine[live, width:], fresh[live, width:] = -3, False
            ids, cosine = ids[:, :width], cosine[:, :width]
            ids = np.where(cosine > -2, ids, -1)
            if last:
                break
            ids, cosine = ids[:, :1], cosine[:, :1]
        return ids, cosine

    def audit(self, least: float, recall: float) -> None:
        """Set the beam for all later queries: the narrowest that finds the matches of a sample of the graph's own vectors.

        Each must find itself, and those with other matches find the share
        ``recall`` of them on average, every query counting alike. A beam
        compares each query with about ``2 * links`` vectors for each of its
        places. If none passes below the cost of comparing all vectors, all
        are compared.
        """
        own = np.unique(np.linspace(0, len(self.vectors) - 1, AUDITED).astype(int))
        others = np.concatenate([(self.vectors[own[at : at + EXACT_ROWS]] @ self.vectors.T >= least).sum(axis=1) for at in range(0, len(own), EXACT_ROWS)]) - 1
        while self.beam < self.widest:
            ids, cosine = self.search(self.vectors[own], self.beam)
            itself = (ids == own[:, None]).any(axis=1)
            found = (cosine >= least).sum(axis=1) - itself
            some = others > 0
            # Queries with more matches than places are asked again with wider beams.
            shares = found[some] / np.minimum(others[some], self.beam - 1)
            if itself.mean() >= recall and (not some.any() or np.minimum(shares, 1).mean() >= recall):
                break
            self.beam *= 2

    def within(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs (query, vector number) with a cosine of about ``least`` or more, and their cosines, in pieces of bounded size."""
        beam = self.beam
        todo = np.arange(len(queries))
        while len(todo) and beam < self.widest:
            ids, cosine = self.search(queries[todo], beam)
            full = cosine[:, -1] >= least  # there may be more behind the beam's end
            row, col = np.nonzero((cosine >= least) & ~full[:, None])
            yield todo[row], self.order[ids[row, col]], cosine[row, col]
            todo, beam = todo[full], 4 * beam
        for at in range(0, len(todo), EXACT_ROWS):
            some = todo[at : at + EXACT_ROWS]
            cosine = queries[some] @ self.vectors.T
            row, col = np.nonzero(cosine >= least)
            yield some[row], self.order[col], cosine[row, col]


def distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct vector, and for every row the number of its vector among those."""
    seen: dict[bytes, int] = {}
    place = np.array([seen.setdefault(v.tobytes(), len(seen)) for v in vectors + 0.0], np.int64)
    return np.unique(place, return_index=True)[1], place


def linked_rows(shard: tuple, query: tuple, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of links and roots of what is linked between a shard and a block of queries.

    Equal vectors are one node of the graph and one query. Their rows are
    counted, and stand for each other: a row of the shard reaches the first row
    of its vector when it is a query itself.
    """
    ids, first, node, exact, graph = shard
    asking, vector, queries = query
    single, rows_of = queries.astype(np.float32), np.bincount(node)
    links, linked = np.zeros(len(queries), np.int64), np.zeros(len(first), bool)
    # Rows of one id on both sides: they are one vector, and no links of each other.
    low, high = np.searchsorted(ids, asking), np.searchsorted(ids, asking, "right")
    own = np.repeat(np.arange(len(asking)), high - low)
    same = np.arange(len(own)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[own]
    own_pair, own_linked = vector[own] * len(first) + node[same], np.zeros(len(own), bool)
    # Points are the distinct queries, then the nodes; each piece leaves a forest.
    points = len(queries) + len(first)
    forest = [np.zeros((2, 0), np.int64)]
    for a, b, cosine in graph.within(single, least - _SLACK):
        close = np.flatnonzero(cosine < least + _SLACK)
        keep = np.ones(len(a), bool)
        for at in range(0, len(close), CONFIRMED):
            c = close[at : at + CONFIRMED]
            keep[c] = np.einsum("ij,ij->i", queries[a[c]], exact[b[c]]) >= least
        a, b = a[keep], b[keep]
        links += np.bincount(a, rows_of[b], len(queries)).astype(np.int64)
        linked[b] = True
        own_linked |= np.isin(own_pair, a * len(first) + b)
        root = local_roots(a, b + len(queries), points)
        forest.append(np.stack((np.arange(points), root))[:, root != np.arange(points)])
    counts = links[vector] - np.bincount(own[own_linked], minlength=len(asking))
    nodes, at = np.unique(np.concatenate((asking, ids[first[linked]], ids[first[node[same]]])), return_inverse=True)
    here, there, self_ = np.split(at, [len(asking), len(asking) + linked.sum()])
    a, b = np.concatenate(forest, axis=1) + len(nodes)
    ends = np.concatenate((a, here, there, here[own])), np.concatenate((b, vector + len(nodes), np.flatnonzero(linked) + len(queries) + len(nodes), self_))
    roots = local_roots(*ends, len(nodes) + points)[: len(nodes)]
    total = np.zeros(len(nodes), np.int64)
    np.add.at(total, here, counts)
    told = np.isin(np.arange(len(nodes)), here) | (roots != np.arange(len(nodes)))
    return nodes[told], total[told], nodes[roots[told]]


def each_pair(shards: DataFrame, queries: DataFrame, compare: Callable[[bytes, bytes], Iterator[pa.Table]], schema: str) -> DataFrame:
    """Rows that ``compare`` gives for every shard and every block of queries of its label.

    Both tables have a row per piece, with its ``data`` and in ``others`` the number of
    pieces that it meets. A pair is a group of its own, so a task holds one shard and one
    block at a time, however many there are.
    """
    label = ["label", "length"]
    met = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    left = shards.select(*label, F.col("piece").alias("shard"), met.alias("block"), "data")
    right = queries.select(*label, met.alias("shard"), F.col("piece").alias("block"), "data")

    def meet(shard: pa.Table, query: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and query.num_rows:
            found = list(compare(shard["data"][0].as_py(), query["data"][0].as_py()))
        return pa.concat_tables(found) if found else empty

    empty = pa.table({name: pa.array([], pa.int64()) for name in (c.split()[0] for c in schema.split(","))})
    keys = [*label, "shard", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)


def near_duplicates(vectors: DataFrame, least: float = 0.93, recall: float = 0.99) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` and ``component_id``.

    Vectors link when their labels are equal and not null, their lengths agree
    and their cosine is ``least`` or more. A vector that is null, all zero or
    holds a null or non-finite component links with nothing. ``component_id`` is
    the smallest id reachable by links. A row without an id has no links and no
    component. Repeated ids count as one vector in
    ``component_id``, and links between them are not counted.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    good = rows.filter(usable).withColumn("length", F.size("embedding"))
    sizes = good.groupBy("label", "length").agg(F.count("*").alias("n"))
    cut = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 30))

    # Each block of queries meets a copy of every shard of its label, so blocks grow with the label, up to the size of a shard.
    shard_rows = F.lit(SHARD_ROWS)
    block_rows = F.greatest(F.lit(QUERY_ROWS), F.least(shard_rows, F.col("n") / QUERY_BLOCKS))

    def of_size(most: Column, met: Column) -> DataFrame:
        pieces = sizes.select("label", "length", F.ceil(F.col("n") / most).alias("pieces"), F.ceil(F.col("n") / met).cast("int").alias("others"))
        return good.join(pieces, ["label", "length"]).withColumn("piece", F.pmod(cut, F.col("pieces")).cast("int"))

    def unit(table: pa.Table) -> np.ndarray:
        flat = np.array(table["embedding"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        flat = flat / np.abs(flat).max(axis=1, keepdims=True)
        return flat / np.linalg.norm(flat, axis=1, keepdims=True)

    def packed(table: pa.Table, content: object) -> pa.Table:
        keys = {c: table[c].slice(0, 1) for c in ("label", "length", "piece", "others")}
        return pa.table(keys | {"data": pa.array([pickle.dumps(content)], pa.binary())})

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        exact = unit(table)
        first, node = distinct_rows(exact)
        graph = SmallWorld(exact[first])
        graph.audit(least - _SLACK, recall)
        return packed(table, (table["vec_id"].to_numpy(), first, node, exact[first], graph))

    def ask(table: pa.Table) -> pa.Table:
        ids, exact, batches = table["vec_id"].to_numpy(), unit(table), []
        for at in range(0, len(ids), QUERY_ROWS):
            some = exact[at : at + QUERY_ROWS]
            first, vector = distinct_rows(some)
            batches.append((ids[at : at + QUERY_ROWS], vector, some[first]))
        return packed(table, batches)

    def compare(shard: bytes, query: bytes) -> Iterator[pa.Table]:
        vectors_and_graph = pickle.loads(shard)
        for queries in pickle.loads(query):
            yield pa.table([pa.array(x) for x in linked_rows(vectors_and_graph, queries, least)], names=["vec_id", "n_links", "root"])

    spec = "label {label}, length int, piece int, others int, data binary".format(label=vectors.schema["label"].dataType.simpleString())
    shards = of_size(shard_rows, block_rows).groupBy("label", "length", "piece").applyInArrow(build, spec)
    queries = of_size(block_rows, shard_rows).groupBy("label", "length", "piece").applyInArrow(ask, spec)
    found = cut_lineage(each_pair(cut_lineage(shards), queries, compare, "vec_id long, n_links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    out = rows.select("vec_id").join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
