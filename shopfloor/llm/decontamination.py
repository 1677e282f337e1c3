"""Find benchmark passages in training documents with a full-text index per shard.

A shard is one piece of a batch of documents, a few megabytes of text. Words that no benchmark item uses cannot be
part of a match, so a shard is indexed as its runs of benchmark words that are
long enough to hold a pattern; this loses no match. All patterns are then
searched backwards at once, located, and merged to spans per document.
Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.batches import in_pieces
from shopfloor.llm.fm_index import FmIndex

BENCHMARK_BLOCK_BYTES = 16 << 20
# Digits, letters in lower case and everything beyond ASCII stay; the rest separates words.
_FOLD = bytes(
    c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)


def fold_words(text: str | None) -> list[bytes]:
    """Words in lower case; every ASCII character but letters and digits separates them."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def word_count(text: Column) -> Column:
    """The number of words that ``fold_words`` finds; 0 for null."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    return F.when(text.isNull(), 0).otherwise(F.size(words))


class Patterns:
    """The windows of one block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in fold_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).update([item] if item is not None else [])
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, p in zip(self.rows, owners, strict=True):
            row[window - len(p) :] = p

    def find(self, docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in a shard: pattern numbers and positions in the shard's words."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.rows):
            return nothing
        known = self.vocabulary.get
        # A 0 after each document keeps its last word apart from the next one's first.
        symbols = np.concatenate([np.fromiter((known(w, 0) for w in [*d, b""]), np.int64, len(d) + 1) for d in docs])
        ends = np.flatnonzero(symbols == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        keep = np.repeat(lengths >= self.lengths.min(), lengths + 1)
        origin = np.flatnonzero(keep)
        if not len(origin):
            return nothing
        index = FmIndex(symbols[origin], len(self.vocabulary))
        low, high = index.search(self.rows)
        counts = np.maximum(high - low, 0)
        pattern = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(pattern)) - np.repeat(np.cumsum(counts) - counts, counts) + low[pattern]
        return pattern, origin[index.locate(rows)]


def _search(patterns: Patterns, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hits of these patterns to the ``hit`` masks and ``items`` of each document."""
    for batch in in_pieces(batches):
        names = batch.schema.names
        docs = [fold_words(t) for t in batch.column(names.index("_text")).to_pylist()]
        starts = np.cumsum([0] + [len(d) + 1 for d in docs])
        pattern, at = patterns.find(docs)
        edges = np.bincount(at, minlength=starts[-1] + 1) - np.bincount(at + patterns.lengths[pattern], minlength=starts[-1] + 1)
        hit = np.cumsum(edges) > 0
        items = [set(x or ()) for x in batch.column(names.index("items")).to_pylist()]
        for d, p in set(zip((np.searchsorted(starts, at, "right") - 1).tolist(), pattern.tolist())):
            items[d] |= patterns.owners[p]
        masks = []
        for d, earlier in enumerate(batch.column(names.index("hit")).to_pylist()):
            mask = np.packbits(hit[starts[d] : starts[d + 1] - 1])
            masks.append((mask | np.frombuffer(earlier, np.uint8) if earlier else mask).tobytes())
        new = {"n_words": pa.array([len(d) for d in docs], pa.int64()), "hit": pa.array(masks, pa.binary()), "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([new.get(n, batch.column(k)) for k, n in enumerate(names)], names=names)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn hit masks into merged spans of words."""
    for batch in batches:
        spans, n_hit = [], []
        for mask, n in zip(batch.column("hit").to_pylist(), batch.column("n_words").to_pylist(), strict=True):
            bits = np.unpackbits(np.frombuffer(mask, np.uint8), count=n)
            edges = np.flatnonzero(np.diff(bits, prepend=0, append=0))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            n_hit.append(int(bits.sum()))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        rest = [(n, batch.column(n)) for n in batch.schema.names if n not in ("hit", "_text")]
        yield pa.RecordBatch.from_pydict(dict(rest) | {"n_hit": pa.array(n_hit, pa.int64()), "spans": pa.array(spans, kind)})


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 10
) -> DataFrame:
    """One row per document: id, ``n_words``, ``items``, ``n_hit`` and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. A pattern is ``window``
    consecutive words of an item, or the whole item if it has fewer. ``items``
    lists, sorted as strings, the items with a pattern in the document;
    ``spans`` are merged runs of matched words, end exclusive, ``n_hit`` words
    in all. Null and empty texts have no words on either side. Items without an
    id match but are not listed; repeated items count once. The benchmark is
    read in blocks of ``BENCHMARK_BLOCK_BYTES``, so its size is not limited by
    the memory of a task.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BENCHMARK_BLOCK_BYTES + 1
    id_type = docs.schema[id_col].dataType.simpleString()
    out = docs.select(id_col, F.col(text_col).alias("_text")).withColumns(
        {"n_words": F.lit(0).cast("long"), "hit": F.lit(None).cast("binary"), "items": F.array().cast("array<string>")}
    )
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        patterns = Patterns([tuple(r) for r in rows], window)
        if block < blocks - 1:
            out = out.mapInArrow(lambda batches, p=patterns: _search(p, batches), out.schema)
    schema = f"`{id_col}` {id_type}, n_words long, items array<string>, n_hit long, spans array<struct<start: long, end: long>>"
    # The last search and the merging share a process, so texts do not travel back.
    return out.mapInArrow(lambda batches: _spans(_search(patterns, batches)), schema)
