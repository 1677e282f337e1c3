"""Audit how the words of each source differ from those of its language and of its other sources.

Terms are counted by 64-bit digests, so that no text travels with the counts. A
list of distinct terms, kept apart, tells from the least and the greatest term
of a digest whether several share it; these get numbers of their own. Texts are
joined back only to the terms that the report shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.batches import in_pieces
from shopfloor.llm.hashing import word_hashes
from shopfloor.operators.aggregates import top_k_per_group
from shopfloor.operators.relational import broadcast_if_bounded, join_per_key
from shopfloor.session import scratch_path

SCALE = 1_000_000_000
# What becomes of each byte of a text: A-Z get lower case, other ASCII characters but a-z part the terms.
FOLDED = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_ROWS_PER_BUCKET, _CELLS_AT_ONCE = 1 << 20, 1 << 20


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows that several steps use to the shared folder, and read them back."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _terms(texts: pa.Array) -> list[list[bytes]]:
    return [(t or "").encode("utf-8", "surrogatepass").translate(FOLDED).split() for t in texts.to_pylist()]


def _digests(terms: list[bytes], bits: int) -> np.ndarray:
    return (word_hashes(terms) >> np.uint64(64 - bits)).view(np.int64)


def _distinct_terms(texts: DataFrame, bits: int) -> DataFrame:
    """``term`` and ``digest`` of all terms."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            terms = list(set(chain.from_iterable(_terms(batch.column("text")))))
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()).cast(pa.string()), pa.array(_digests(terms, bits))], ["term", "digest"])

    return texts.mapInArrow(found, "term string, digest long").distinct()


def _term_counts(docs: DataFrame, shared: list[int], bits: int) -> DataFrame:
    """Occurrences ``n`` and ``docs`` of each digest by language and source; ``term`` only for ``shared`` digests."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            by_doc = _terms(batch.column("text"))
            words = list(chain.from_iterable(by_doc))
            digests, word = np.unique(_digests(words, bits), return_inverse=True)
            texts: dict[bytes, int] = {}
            for k in np.flatnonzero(np.isin(digests, shared)[word]):
                at = texts.setdefault(words[k], len(digests) + len(texts))
                word[k] = at
            digests = np.concatenate([digests, _digests(list(texts), bits)])
            term = pa.array([None] * (len(digests) - len(texts)) + [t.decode() for t in texts], pa.string())
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            doc, width = np.repeat(np.arange(len(by_doc)), [len(x) for x in by_doc]), max(1, len(digests))
            keys, n = np.unique(group[doc] * width + word, return_counts=True)
            once = np.unique(doc * width + word)
            _, docs_ = np.unique(group[once // width] * width + once % width, return_counts=True)
            where, which = keys // width, keys % width
            names = [lang.dictionary.take(pa.array(where // max(1, len(source.dictionary)))), source.dictionary.take(pa.array(where % max(1, len(source.dictionary))))]
            yield pa.RecordBatch.from_arrays([*names, pa.array(digests[which]), term.take(pa.array(which)), pa.array(n), pa.array(docs_)], ["lang", "source", "digest", "term", "n", "docs"])

    rows = docs.mapInArrow(counted, "lang string, source string, digest long, term string, n long, docs long")
    return rows.groupBy("lang", "source", "digest", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the whole billionths of ``count + 1`` in ``total + terms``, exact for counts of any size."""
    parts = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", parts, (total + terms).cast("decimal(20,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _between_sources(groups: pa.Table, rows: pa.Table) -> pa.Table:
    """Summed divergence of each source of a language from each other one, over the terms of one bucket.

    ``groups`` has all sources with the share of a term they lack, ``rows`` the shares of the terms they have.
    """
    names = groups["source"].combine_chunks()
    lacking = groups["lacking"].to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    digest, number = rows["digest"].to_numpy(), rows["number"].to_numpy()
    order = np.lexsort((number, digest))
    digest, number = digest[order], number[order]
    source = pc.index_in(rows["source"], value_set=names).to_numpy()[order]
    share = rows["share"].to_numpy()[order]
    new = np.append(True, (digest[1:] != digest[:-1]) | (number[1:] != number[:-1]))[: len(digest)]
    term = np.cumsum(new) - 1
    at_once = max(1, _CELLS_AT_ONCE // len(names))
    for low in range(0, int(term[-1]) + 1 if len(term) else 0, at_once):
        a, b = np.searchsorted(term, (low, low + at_once))
        shares = np.repeat(lacking[:, None], term[b - 1] - low + 1, axis=1)
        shares[source[a:b], term[a:b] - low] = share[a:b]
        for k, own in enumerate(shares):
            total[k] += ((own - shares) ** 2 // shares).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    language = pa.array([groups["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": language, "source": names.take(one), "item": names.take(other), "value": total[one, other]})


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 3, most_terms: int = 200, digest_bits: int = 64
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from the greatest value down in each source and part.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case;
    a language keeps those in ``least_docs`` of its documents. A term's share p
    is (count + 1) / (all counts + kept terms) in billionths, rounded down, plus
    1, and p diverges from q by (p - q)**2 / q, rounded down. Part ``pair`` has
    every other source of the language with the sum over all kept terms, part
    ``term`` the ``most_terms`` terms that are more frequent in the source than
    in its language. Null texts, languages and sources count as empty ones;
    sources without terms take part in all pairs. Ties are ranked by item.
    """
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    terms = _stored(_distinct_terms(named.select("text"), digest_bits), "divergence-terms")
    several = terms.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest")).filter("least < greatest")
    # Terms that share a digest are numbered from 1, all others have number 0. With 64 bits hardly
    # any do: among a billion distinct terms one pair in 37 corpora, so their digests fit anywhere.
    by_digest = Window.partitionBy("digest").orderBy("term")
    split = _stored(terms.join(several.select("digest"), "digest", "left_semi").withColumn("number", F.row_number().over(by_digest)), "divergence-split")
    shared = [r.digest for r in split.select("digest").distinct().collect()]
    counts = _term_counts(named, shared, digest_bits).join(broadcast_if_bounded(split), ["digest", "term"], "left").fillna(0, ["number"]).drop("term")
    of_term = Window.partitionBy("lang", "digest", "number")
    placed = counts.withColumns({"lang_docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term), "first": F.col("source") == F.min("source").over(of_term)})
    kept = _stored(placed.filter(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"), "divergence-counts")

    sources = named.select("lang", "source").distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    groups = sources.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
    groups = _stored(groups, "divergence-sources")
    named_groups = groups.withColumn("group", F.struct("lang", "source"))
    shares = join_per_key(kept.withColumn("group", F.struct("lang", "source")).drop("lang", "source"), broadcast_if_bounded(named_groups), "group").select(
        "lang", "source", "digest", "number",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )

    buckets = kept.count() // _ROWS_PER_BUCKET + 8
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("lacking")
    everywhere = groups.select(F.col("lang").alias("lang"), F.col("source").alias("source"), lacking, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    dealt = shares.select("lang", "source", "digest", "number", "share", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"))
    sums = everywhere.groupBy("lang", "bucket").cogroup(dealt.groupBy("lang", "bucket")).applyInArrow(_between_sources, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    more = shares.filter("share > lang_share").select("lang", "source", "digest", "number", _divergence(F.col("share"), F.col("lang_share")).alias("value"))
    # Values that fewer than ``most_terms`` terms exceed: only these terms can be shown, and ties need their texts.
    above = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = more.groupBy("lang", "source", "value").count().withColumn("greater", F.coalesce(F.sum("count").over(above), F.lit(0)))
    shown = more.join(values.filter(F.col("greater") < most_terms).select("lang", "source", "value"), ["lang", "source", "value"])
    texts = terms.join(broadcast_if_bounded(split), ["digest", "term"], "left").select("digest", F.coalesce("number", F.lit(0)).alias("number"), F.col("term").alias("item"))
    listed = shown.join(texts, ["digest", "number"]).select("lang", "source", "item", "value")
    top = top_k_per_group(listed, ["lang", "source"], [F.desc("value"), F.asc("item")], most_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).unionByName(top.withColumn("part", F.lit("term")).select(columns))
