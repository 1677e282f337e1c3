"""Find out which hashes occur more than once in a corpus, block of documents by block.

Every block sends its distinct hashes, sorted and cut into ranges, to one group
per range. That group answers each block with one bit per hash: does another
block have it too? A hash therefore travels once per block and not once per
occurrence, so however often a passage is repeated, no group grows by more than
one entry per block. Answers are matched by the sorted order of the hashes, not
by the order of rows, so a block that is computed again after the loss of an
executor gets the same bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import scratch_path

BLOCK_BYTES = 4 << 20
LEAST_BLOCKS = 8
MESSAGE = "part int, block int, hashes binary"
ANSWER = "part int, block int, bits binary"
_SENT = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary())])
_ANSWERED = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("bits", pa.binary())])


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_at``, the file of each row and its place there, which tell equal rows apart.

    Rows that do not come straight from Parquet files are written to some first.
    """
    try:
        return docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "corpus-rows")
        docs.write.parquet(path)
        return with_place(docs.sparkSession.read.schema(docs.schema).parquet(path))


def in_blocks(docs: DataFrame, text_col: str) -> tuple[DataFrame, int]:
    """Add ``block``, which spreads the documents over groups of about ``BLOCK_BYTES`` of text.

    Repeated rows are spread like others. Returns the table and the number of
    blocks, which follows from the text alone.
    """
    docs = with_place(docs)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(LEAST_BLOCKS, total // BLOCK_BYTES + 1)
    return docs.withColumn("block", F.pmod(F.xxhash64("_file", "_at"), F.lit(n)).cast("int")).drop("_file", "_at"), n


def messages(block: int, hashes: np.ndarray, parts: int) -> pa.Table:
    """The distinct hashes of one block, cut into ``parts`` ranges of hash values."""
    distinct = np.unique(hashes)
    part = ((distinct >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    found, starts = np.unique(part, return_index=True)
    return pa.table(
        [
            pa.array(found.astype(np.int32)),
            pa.array(np.full(len(found), block, np.int32)),
            pa.array([piece.tobytes() for piece in np.split(distinct, starts[1:])] if len(found) else [], pa.binary()),
        ],
        schema=_SENT,
    )


def _answer(sent: pa.Table) -> pa.Table:
    pieces = [np.frombuffer(x, np.uint64) for x in sent["hashes"].to_pylist()]
    values, where, counts = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
    shared = np.split((counts > 1)[where], np.cumsum([len(x) for x in pieces])[:-1])
    return pa.table([sent["part"], sent["block"], pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())], schema=_ANSWERED)


def answers(sent: DataFrame) -> DataFrame:
    """For each message, one bit per hash: whether another block sent the same hash."""
    return sent.groupBy("part").applyInArrow(_answer, ANSWER)


def repeated(hashes: np.ndarray, parts: int, answered: pa.Table) -> np.ndarray:
    """The hashes of a block, sorted, that occur twice in it or also in another block."""
    distinct, counts = np.unique(hashes, return_counts=True)
    part = ((distinct >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    again = counts > 1
    _, starts, lengths = np.unique(part, return_index=True, return_counts=True)
    rows = sorted(zip(answered["part"].to_pylist(), answered["bits"].to_pylist()))
    for start, n, (_, bits) in zip(starts, lengths, rows, strict=True):
        again[start : start + n] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
    return distinct[again]


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
