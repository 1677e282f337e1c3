"""Token counts of documents, encoded once per distinct text and kept in a digest cache."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.operators.relational import join_per_key

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
_TEXTS_AT_ONCE = 256
_PIECES_KEPT = 1_000_000
# One space between two other characters: byte-level vocabularies never put it inside a token.
_SEAM = re.compile(r"(?<=\S)(?= \S)")


class PieceCounts(dict):
    """Token counts by piece of text, encoding each distinct piece once.

    Byte-level tokenizers cut text before every single space, so counts of the
    pieces between such seams add up to the count of the text. A text that
    holds an added token, and any text of another kind of tokenizer, is one piece.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        self.seams = parts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        self.added = [t["content"] for t in parts["added_tokens"]]

    def count(self, texts: list[str]) -> list[int]:
        whole = not self.seams
        pieces = [[t] if whole or any(a in t for a in self.added) else _SEAM.split(t) for t in texts]
        if len(self) > _PIECES_KEPT:
            self.clear()
        new = list({p for parts in pieces for p in parts if p not in self})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.update(zip(new, map(len, encoded), strict=True))
        return [sum(map(self.__getitem__, parts)) for parts in pieces]


@cache
def _counts_by(definition: str) -> PieceCounts:
    """Kept between the tasks of one worker process."""
    return PieceCounts(definition)


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the first row of each digest that this task meets."""
    seen: set[bytes] = set()
    for batch in batches:
        keep = []
        for digest in batch.column("digest").to_pylist():
            keep.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(keep, pa.bool_()))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` and ``n_tokens``. A null text counts as an empty one.

    ``cache_path`` holds the counts by digest of text and digest of tokenizer
    file. Texts that are not in it are encoded once each and appended. Counts
    are those of the tokenizer library without added special tokens, truncation
    or padding. Equal texts meet in one task only after each task has dropped
    its own repeats, so a text with many copies does not overload any.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    version = hashlib.sha256(definition).hexdigest()
    shared = spark.sparkContext.broadcast(definition.decode())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counts_by(shared.value)
        for batch in _first_of_each(batches):
            counts = []
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                counts += pieces.count(batch.column("text").slice(at, _TEXTS_AT_ONCE).to_pylist())
            yield pa.RecordBatch.from_pydict(
                {"digest": batch.column("digest"), "tokenizer": pa.array([version] * len(counts), pa.string()), "n_tokens": pa.array(counts, pa.int64())}
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    distinct = texts.mapInArrow(_first_of_each, texts.schema).repartition("digest")
    misses = distinct.join(known, "digest", "left_anti").select("digest", "text")
    misses.mapInArrow(encoded, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    # Two runs that append the same text at once leave two equal rows.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = docs.select(id_col, digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    return join_per_key(sizes, counts, "digest").drop("digest")
