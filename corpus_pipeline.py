"""Corpus preparation from raw documents to a training mix.

Each stage takes ``(spark, docs, corpus_dir)`` and returns the documents it
keeps, with the columns it was given, whatever their names; the last adds the
tokens and the chance by which each was drawn. ``run`` writes the output of each
stage as Parquet to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, language_id, mixing, ngram_join, personal_data
from shopfloor.llm.queries import mixing_dimensions
from shopfloor.operators.relational import broadcast_if_bounded
from shopfloor.session import cut_lineage, scratch_path

PASSAGE = 10


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` less the keys in ``dropped``. A short list of keys goes to the documents, so that their texts stay in place."""
    keys = broadcast_if_bounded(cut_lineage(dropped.select(key).distinct()))
    return docs.join(keys, key, "left_anti").drop(key)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``: the id, then the file of the row and its place there, so that no two rows are equal.

    Rows that do not come straight from Parquet files are written to some first.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    # The cast makes all fields nullable, as they are when Python returns them.
    key = key.cast(f"struct<no_id: boolean, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, file: long, at: long>")
    try:
        return docs.withColumn("_row", key)
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "corpus-rows")
        docs.write.parquet(path)
        return with_row_key(docs.sparkSession.read.parquet(path))


def set_aside(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that an operator's own columns cannot replace given ones."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_given"))


def restored(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``set_aside`` packed, in their order; those in ``changed`` get new values."""
    kept = {c: F.col("text") if c == "text" else F.col(f"_given.`{c}`") for c in columns}
    return found.select(*[changed.get(c, value).alias(c) for c, value in kept.items()])


def known_language(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language fits better than the others together."""
    found = language_id.identify(set_aside(docs), language_id.train(docs))
    return restored(found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= 0.5)), docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Rows are told apart by a key of their own, as ids may be repeated or null. A
    row without an id is kept only where its whole group has none.
    """
    rows = with_row_key(docs)
    groups = ngram_join.similar_documents(rows, "_row")
    return without(rows, groups.filter("_row != component_id"), "_row").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold ``PASSAGE`` consecutive words of a benchmark item, or consist of a shorter item.

    Shorter items within longer documents, such as "yes", are no sign of a leak,
    and these documents stay whole. Only the text decides, so its digest is the key.
    """
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    # Items are named by their length, up to PASSAGE, so a hit tells how many words it has.
    lengths = benchmark.select(F.least(decontamination.word_count(F.col("text")), F.lit(PASSAGE)).alias("item_id"), "text")
    texts = docs.withColumn("_digest", F.sha2("text", 256))
    found = decontamination.find_benchmark_passages(texts, lengths, "_digest", window=PASSAGE)
    leaked = F.array_contains("items", F.least("n_words", F.lit(PASSAGE)).cast("string"))
    return without(texts, found.filter(leaked), "_digest").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    found = personal_data.find_personal_data(set_aside(docs)).withColumn("text", personal_data.masked())
    return restored(found, docs.columns, n_chars=F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Sample documents to flattened shares of source, language and topic. Those without an id are drawn by their text."""
    by_text = F.xxhash64("text").cast(docs.schema["doc_id"].dataType)
    keyed = docs.withColumn("_key", F.coalesce("doc_id", by_text))
    return mixing.sample_to_shares(keyed, mixing_dimensions(), mixing.estimated_tokens(F.col("text")), "_key").drop("_key")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``corpus_dir``."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
