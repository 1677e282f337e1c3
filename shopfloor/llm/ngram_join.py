"""Join documents whose sets of word n-grams are similar, by partitioning the universe of n-grams.

Two sets with Jaccard similarity t or more differ in at most H elements, where H
follows from their sizes. All n-grams are dealt to segments by hash, so few
enough differences leave some segment equal, or different by one element. Each
size band has its own number of segments, some of which also tolerate one
difference: they index the segment and all it becomes by deleting one element.
The split between the two kinds is chosen by estimated cost. Documents that
share a signature are candidates. A bound from small sketches leaves those that
may be similar, and among them similarity is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import sharing
from shopfloor.llm.components import connected_components
from shopfloor.llm.hashing import mix, window_hashes, word_hashes
from shopfloor.operators.relational import join_per_key
from shopfloor.session import cut_lineage, scratch_path

BAND_GROWTH = 1.25
GROUP_PIECE = 500
VISITORS = 8
# Cost model: chance that unrelated documents agree on one n-gram, and what a false candidate costs in signatures.
AGREE, FALSE_CANDIDATE = 0.1, 100.0


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words`` consecutive words; a shorter text is one n-gram, an empty one has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(window_hashes(word_hashes(found), min(words, max(1, len(found)))))


def allocate(least: int, difference: int) -> tuple[int, int, int]:
    """Segments that tolerate one difference, segments that must be equal, and spare tolerance.

    Equal empty segments prove nothing, so tolerance is added for the empty ones
    that nearly all sets of ``least`` elements stay below.
    """
    if not difference:
        return 0, 1, 0
    empty = (difference + 1) * math.exp(-least / (difference + 1))
    spare = math.ceil(empty + 3 * math.sqrt(empty))
    total, best = difference + 1 + spare, (math.inf, 0)
    for loose in range(total // 2 + 1):
        size = least / (total - loose)
        cost = total - 2 * loose + loose * (size + 1)
        cost += FALSE_CANDIDATE * ((total - 2 * loose) * AGREE**size + loose * size * AGREE ** max(size - 1, 0))
        best = min(best, (cost, loose))
    return best[1], total - 2 * best[1], spare


@lru_cache(maxsize=4096)
def schemes(size: int, percent: int) -> list[tuple[int, int, int, int]]:
    """The size bands in which a set of ``size`` may meet a partner: band, then its allocation."""
    out, low, band = [], 1, 0
    while low <= size:
        high = max(low, int(low * BAND_GROWTH))  # last size of the smaller partner
        partner = high * 100 // percent
        if size <= partner:
            out.append((band, *allocate(low, (high + partner) * (100 - percent) // (100 + percent))))
        low, band = high + 1, band + 1
    return out


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share at least one if their similarity is ``percent`` or more."""
    out = [np.zeros(0, np.uint64)]
    for band, loose, tight, spare in schemes(len(grams), percent):
        n = loose + tight
        segment = (mix(grams + np.uint64(band + 1)) % np.uint64(n)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        present, starts, sizes = np.unique(segment[order], return_index=True, return_counts=True)
        sums = np.zeros(n, np.uint64)
        sums[present] = np.add.reduceat(grams[order], starts)
        counts = np.zeros(n, np.int64)
        counts[present] = sizes
        place = (np.arange(n) + (band << 32)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out.append(mix(sums[present] + place[present]))
        one_less = (segment < loose) & (counts[segment] > 1)
        out.append(mix(sums[segment[one_less]] - grams[one_less] + place[segment[one_less]]))
        if 2 * int((counts[:loose] < 2).sum()) + int((counts[loose:] < 1).sum()) > spare:
            # Only empty segments may be equal. Similar sets then share one of their smallest n-grams.
            out.append(mix(grams[: len(grams) - (len(grams) * percent + 99) // 100 + 1] + np.uint64(band + 1)))
    return np.concatenate(out)


def _reached(n: int, similar: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the number of the first one from which it is reached over similar items."""
    root = np.full(n, -1)
    for first in range(n):
        todo = [first] if root[first] < 0 else []
        root[todo] = first
        while todo:
            new = np.flatnonzero(similar(todo.pop()) & (root < 0))
            root[new] = first
            todo += new.tolist()
    return root


def sketch(grams: np.ndarray) -> bytes:
    """The size of a set and how many of its elements fall into each of 256 bins, up to 255."""
    counts = np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256), 255)
    return np.array([len(grams)], np.uint32).tobytes() + counts.astype(np.uint8).tobytes()


def _possibly_linked(sketches: list[bytes], percent: int) -> np.ndarray:
    """Groups by a bound: two sets differ in at least as many elements as the counts of their bins."""
    table = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    sizes, bins = table[:, :4].copy().view(np.uint32)[:, 0].astype(np.int64), table[:, 4:].astype(np.int16)

    def similar(k: int) -> np.ndarray:
        differ = np.abs(bins - bins[k]).sum(axis=1)
        return differ * (100 + percent) <= (sizes + sizes[k]) * (100 - percent)

    return _reached(len(sketches), similar)


def _linked(sets: list[bytes], percent: int) -> np.ndarray:
    """Groups by exact similarity. Common elements are counted by way of the sets that hold each."""
    grams = [np.frombuffer(x, np.uint64) for x in sets]
    _, gram = np.unique(np.concatenate(grams), return_inverse=True)
    sizes = np.array([len(g) for g in grams])
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(gram, kind="stable")]
    ends = np.cumsum(np.bincount(gram))
    starts, of_set = np.concatenate(([0], ends[:-1])), np.split(gram, np.cumsum(sizes)[:-1])

    def similar(k: int) -> np.ndarray:
        lengths = ends[of_set[k]] - starts[of_set[k]]
        at = np.arange(lengths.sum()) + np.repeat(starts[of_set[k]] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(holder[at], minlength=len(sets))
        return 100 * common >= percent * (sizes + sizes[k] - common)

    return _reached(len(sets), similar)


def _within_groups(members: DataFrame, data: DataFrame, compare: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Edges ``a``-``b`` that connect all nodes of a group that ``compare`` connects.

    ``members`` has ``group`` and ``node``, ``data`` has ``node`` and ``data``.
    A group of more than ``GROUP_PIECE`` nodes is cut into pieces. Each piece is
    compared within itself and with a few nodes that visit all pieces, which
    connects most of a group of near copies. Only the nodes still outside its
    largest component are then compared with all others, piece by piece, so no
    link between components is lost.
    """

    def edges(table: pa.Table) -> pa.Table:
        root = compare(table["data"].to_pylist())
        linked = root != np.arange(len(root))
        return pa.table({"a": table["node"].filter(pa.array(linked)), "b": table["node"].take(pa.array(root[linked]))})

    def compared(placed: DataFrame) -> DataFrame:
        found = placed.join(data, "node").select("group", "low", "high", "node", "data")
        return found.groupBy("group", "low", "high").applyInArrow(edges, "a long, b long")

    def pieces(size: Column) -> Column:
        return F.ceil(size / GROUP_PIECE).cast("int")

    def dealt(n: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n).cast("int")

    members = cut_lineage(members)
    sized = join_per_key(members, members.groupBy("group").agg(pieces(F.count("*")).alias("pieces")), "group")
    whole = compared(sized.filter("pieces = 1").select("group", "node", F.lit(0).alias("low"), F.lit(0).alias("high")))
    large = cut_lineage(sized.filter("pieces > 1"))
    if large.isEmpty():
        return whole

    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("draw"), "node"))["node"] for k in range(VISITORS)]
    visitors = large.groupBy("group").agg(F.max("pieces").alias("pieces"), F.array_distinct(F.array(*drawn)).alias("nodes"))
    visits = visitors.select("group", "pieces", F.explode("nodes").alias("node")).select("group", "node", "pieces", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("low"))
    at_home = large.select("group", "node", dealt(F.col("pieces")).alias("low"))
    placed = at_home.unionAll(visits.filter(F.col("low") != dealt(F.col("pieces"))).select("group", "node", "low"))
    near = cut_lineage(compared(placed.withColumn("high", F.col("low"))))

    reached = join_per_key(large.select("group", "node"), connected_components(near), "node", "left")
    reached = reached.select("group", "node", F.coalesce("component", "node").alias("component"))
    counts = reached.groupBy("group", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), pieces(F.max("n")).alias("inside"), pieces(F.sum("n") - F.max("n")).alias("outside")
    )
    # Pieces outside the largest component are numbered first. They meet all pieces, the others meet only them.
    left = join_per_key(reached, largest.filter("outside > 0"), "group")
    inside, outside, out = F.col("inside"), F.col("outside"), F.col("component") != F.col("largest")
    piece = F.when(out, dealt(outside)).otherwise(outside + dealt(inside))
    met = F.when(out, outside + inside).otherwise(outside)
    pairs = left.select("group", "node", piece.alias("piece"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    across = compared(pairs.select("group", "node", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")))
    return whole.unionAll(near).unionAll(across)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of ``words``-grams
    is ``percent`` or more; ``component_id`` is the smallest id reachable by
    links. ASCII letters are compared in lower case, words are separated by
    ASCII white space. Null and empty texts have no n-grams and link with
    nothing. Equal sets are one node, whatever their number. Groups of more than
    ``GROUP_PIECE`` candidate sets are compared piece by piece.
    """
    spark = docs.sparkSession
    blocks, parts = sharing.in_blocks(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
    by_block = blocks.groupBy("block")

    def sets_of(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        sets = [shingle_set(t, words) for t in table["_text"].to_pylist()]
        return sets, [signatures(s, percent) for s in sets]

    def send(table: pa.Table) -> pa.Table:
        return sharing.messages(table["block"][0].as_py(), np.concatenate(sets_of(table)[1]), parts)

    def describe(table: pa.Table, answered: pa.Table) -> pa.Table:
        sets, signed = sets_of(table)
        known = sharing.repeated(np.concatenate(signed), parts, answered)
        nodes = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0].view(np.int64)) if len(s) else None for s in sets]
        seen: set[int | None] = {None}
        shared, grams, sketches = [], [], []
        for node, s, x in zip(nodes, sets, signed, strict=True):
            x = x[sharing.among(x, known)] if node not in seen else x[:0]
            seen.add(node)
            shared.append(x.view(np.int64))
            grams.append(s.tobytes() if len(x) else None)
            sketches.append(sketch(s) if len(x) else None)
        return pa.table(
            {"_id": table["_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(nodes, pa.int64()), "signatures": pa.array(shared, pa.list_(pa.int64())), "grams": pa.array(grams, pa.binary()), "sketch": pa.array(sketches, pa.binary())}
        )

    answered = sharing.answers(by_block.applyInArrow(send, sharing.MESSAGE))
    id_type = docs.schema[id_col].dataType.simpleString()
    path = scratch_path(spark, "ngram-sets")
    schema = f"_id {id_type}, n_shingles long, node long, signatures array<long>, grams binary, sketch binary"
    by_block.cogroup(answered.groupBy("block")).applyInArrow(describe, schema).write.parquet(path)
    described = spark.read.schema(schema).parquet(path)

    signed = described.select("node", F.explode("signatures").alias("signature"))
    first = signed.groupBy("signature").agg(F.min("node").alias("group"), F.max("node").alias("last")).filter("group < last")
    # Sets that share a signature meet in the group of the smallest set that has it.
    members = join_per_key(signed, first, "signature").select("group", "node").distinct()
    distinct = described.filter("grams is not null").dropDuplicates(["node"])
    possible = _within_groups(members, distinct.select("node", F.col("sketch").alias("data")), lambda x: _possibly_linked(x, percent))
    near = connected_components(possible).select(F.col("component").alias("group"), "node")
    linked = connected_components(_within_groups(near, distinct.select("node", F.col("grams").alias("data")), lambda x: _linked(x, percent)))

    classes = described.select("_id", "n_shingles", "node").join(linked, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = classes.groupBy("class").agg(F.min("_id").alias("smallest"))
    out = join_per_key(classes.select("_id", "n_shingles", "class"), smallest, "class", "left")
    return out.select(F.col("_id").alias(id_col), "n_shingles", F.when(F.col("class").isNull(), F.col("_id")).otherwise(F.col("smallest")).alias("component_id"))
