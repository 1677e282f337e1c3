"""Write a corpus as compressed token ids and read it back.

The files are Parquet tables of blocks, so that Spark commits, retries and
places them on any file system. A block holds whole documents: their ids and
lengths as columns, and all their token ids coded by ``range_coder``. Blocks
follow the order of document ids and can be read alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm import range_coder
from shopfloor.llm.batches import in_pieces
from shopfloor.llm.token_counts import _SEAM, PieceCounts
from shopfloor.operators.relational import broadcast_if_bounded

BLOCK_IDS = 1 << 20
_PIECES_KEPT = 1_000_000
_JOINED = 256
_SPACE = r"[\s\pZ\x{85}\x{1C}-\x{1F}\x{0B}]"
_EDGES = f"^$|^{_SPACE}|{_SPACE}$"


class PieceIds:
    """Token ids of texts, encoding each distinct piece between two single spaces once.

    Where a tokenizer cuts before every such space, the ids of a text are those
    of its pieces, one after the other. See ``PieceCounts`` for the exceptions.
    """

    def __init__(self, definition: str):
        rules = PieceCounts(definition)
        self.tokenizer, self.seams, self.added = rules.tokenizer, rules.seams, rules.added
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # how byte-level vocabularies write a space
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def numbers(self, pieces: list[str], plain: bool = False) -> np.ndarray:
        """The place of each piece in the tables, after adding those that are new.

        ``plain`` pieces begin with their only space and have no white space
        beside it or at the end. Many of them are encoded as one text, in which
        each begins with a token of the vocabulary that begins with a space.
        """
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if new:
            at_once = _JOINED if plain else 1
            ids = self._encode(["".join(new[k : k + at_once]) for k in range(0, len(new), at_once)])
            joined = np.concatenate(ids)
            lengths = np.diff(np.append(np.flatnonzero(self.spaced[joined]), len(joined))) if plain else [len(x) for x in ids]
            self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new)), strict=True))
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]).astype(np.int64), np.concatenate([self.ids, joined])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many each text has. A null text has none."""
        if len(self.known) > _PIECES_KEPT:
            self.clear()
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        ends = np.diff(words.offsets.to_numpy()).cumsum()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        # Texts with white space next to a space, or with added tokens, are cut with more care.
        rough = pc.match_substring_regex(distinct, _EDGES).to_numpy(zero_copy_only=False)
        for token in self.added:
            rough |= pc.match_substring(distinct, token).to_numpy(zero_copy_only=False)
        word = coded.indices.to_numpy()
        first = np.zeros(len(word), bool)
        first[np.append(0, ends[:-1])[: len(ends)]] = True
        careful = np.logical_or.reduceat(rough[word], np.flatnonzero(first)) if len(word) else np.zeros(0, bool)
        careful |= not self.seams
        easy = np.repeat(~careful, np.diff(np.append(0, ends)))
        used = np.flatnonzero(np.bincount(word[easy & ~first], minlength=len(distinct)))
        place = np.zeros(len(distinct), np.int64)
        place[used] = self.numbers([" " + w for w in distinct.take(used).to_pylist()], plain=True)
        number = place[word]
        number[easy & first] = self.numbers(distinct.take(word[easy & first]).to_pylist())
        pieces = np.split(number, ends[:-1]) if careful.any() else []
        for k in np.flatnonzero(careful):
            text = texts[k].as_py()
            pieces[k] = self.numbers(_SEAM.split(text) if self.seams and not any(a in text for a in self.added) else [text])
        if pieces:
            number, ends = np.concatenate(pieces), np.cumsum([len(p) for p in pieces])
        sizes = self.lengths[number]
        begins = (np.cumsum(self.lengths) - self.lengths)[number]
        upto = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(upto[-1]) + np.repeat(begins - upto[:-1], sizes)]
        return ids, np.diff(np.append(0, upto[ends])) if len(ends) else np.zeros(0, np.int64)


@cache
def _ids_by(definition: str) -> PieceIds:
    """Kept between the tasks of one worker process, which have one core each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(definition)


def _blocks(batches: Iterable[pa.RecordBatch], encoder: PieceIds, end_id: int | None, part: int) -> Iterator[pa.RecordBatch]:
    """Cut documents in order into blocks of about ``BLOCK_IDS`` ids."""
    ids, sizes, docs, number = [], [], [], 0

    def block() -> pa.RecordBatch:
        coded = range_coder.encode(np.concatenate(ids))
        documents = pa.chunked_array(docs).combine_chunks()
        row = [pa.array([part], pa.int32()), pa.array([number], pa.int64()), pa.array([sum(map(len, ids))], pa.int64())]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (documents, pa.array(np.concatenate(sizes), pa.int64()))]
        return pa.RecordBatch.from_arrays([*row, *lists, pa.array([coded], pa.binary())], ["part", "block", "n_ids", "documents", "sizes", "coded"])

    for batch in in_pieces(batches):
        found, lengths = encoder.encode(batch.column("text"))
        if end_id is not None:
            found, lengths = np.insert(found, np.cumsum(lengths), end_id), lengths + 1
        ids.append(found)
        sizes.append(lengths)
        docs.append(batch.column("document"))
        if sum(map(len, ids)) >= BLOCK_IDS:
            yield block()
            ids, sizes, docs, number = [], [], [], number + 1
    if docs:
        yield block()


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = 0) -> None:
    """Write the token ids of all texts to ``path``, a new folder, in ascending order of document ids.

    Ids are those of the tokenizer library without added special tokens;
    ``end_id``, if given, follows each document. A null or empty text has no
    other ids. Null document ids come first; documents of equal id follow each
    other in the order of a hash of their texts, and equal rows may be dealt to
    several tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read().decode())
    id_type = docs.schema[id_col].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _blocks(batches, _ids_by(shared.value), end_id, TaskContext.get().partitionId())

    rows = docs.select(F.col(id_col).alias("document"), F.col(text_col).alias("text"))
    keyed = rows.withColumns({"_text": F.xxhash64("text"), "_from": F.spark_partition_id()})
    order = ["document", "_text", "_from"]
    dealt = keyed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    schema = f"part int, block long, n_ids long, documents array<{id_type}>, sizes array<long>, coded binary"
    dealt.select("document", "text").mapInArrow(coded, schema).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: ``document``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block raises an error.
    """
    blocks = spark.read.parquet(path)
    ids_of = blocks.schema["documents"].dataType.elementType.simpleString()
    # One row per part, then one per block of a part: both are small next to the ids.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    within = blocks.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("inside"))
    starts = within.join(parts, "part").select("part", "block", (F.col("before") + F.col("inside")).alias("start"))
    placed = blocks.join(broadcast_if_bounded(starts), ["part", "block"]).select("documents", "sizes", "start", "coded")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                documents, sizes = batch.column("documents")[k].values, batch.column("sizes")[k].values.to_numpy()
                data = range_coder.decode(batch.column("coded")[k].as_py()).astype("<u4")
                ends = np.append(0, np.cumsum(sizes))
                start = batch.column("start")[k].as_py() + ends[:-1]
                ids = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([documents, pa.array(start), ids.cast(pa.binary())], ["document", "start", "ids"])

    return placed.mapInArrow(read, f"document {ids_of}, start long, ids binary")
