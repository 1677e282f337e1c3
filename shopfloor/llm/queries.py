"""Jobs over a folder of corpus tables. Each applies one operator to its whole table and returns digests or counts.

Every function takes ``(spark, corpus_dir)``; the folder holds ``documents``,
``benchmark``, ``embeddings`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, embedding_dedup, language_id, mixing, ngram_join, source_divergence, substring_dedup, token_counts, token_files, toxicity
from shopfloor.llm.sampling import held_out
from shopfloor.session import scratch_path

TOKEN_LIMIT = 512


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def substring_dedup_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Words removed from each document because a passage of 35 words repeats, and a digest of what is kept."""
    out = substring_dedup.remove_repeated_passages(_table(spark, corpus_dir, "documents"), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def decontaminate_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Benchmark items found in each document, and how many of its words they cover."""
    found = decontamination.find_benchmark_passages(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def embedding_dedup_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label at a cosine of 0.93 or more; the smallest id of a component is kept."""
    out = embedding_dedup.near_duplicates(_table(spark, corpus_dir, "embeddings"), least=0.93)
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mixing_dimensions(text_col: str = "text") -> dict[str, Column]:
    """Source, language and topic of a document."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(F.col(text_col))}


def mix_sources_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics meet flattened token shares."""
    docs = _table(spark, corpus_dir, "documents")
    out = mixing.sample_to_shares(docs, mixing_dimensions(), mixing.estimated_tokens(F.col("text")))
    return out.select("doc_id", "source", "lang", "mix_tokens", "mix_probability")


def token_counts_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Token count of every document, with a cache of its own for the run."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = token_counts.count_tokens(_table(spark, corpus_dir, "documents"), tokenizer, scratch_path(spark, "token-counts"))
    return out.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_id_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, corpus_dir, "documents")
    out = language_id.identify(docs.select("doc_id", "text"), language_id.train(docs.filter(~held_out("doc_id"))))
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def toxicity_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels = _table(spark, corpus_dir, "labels").filter(~held_out("doc_id")).select("doc_id", "toxic")
    out = toxicity.score(docs, toxicity.train_on(docs, labels, "doc_id"))
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return out.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def ngram_join_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.similar_documents(_table(spark, corpus_dir, "documents"), words=4, percent=85)


def source_divergence_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How the words of each source differ from its language and from the other sources of that language."""
    return source_divergence.source_divergence(_table(spark, corpus_dir, "documents"))


def token_files_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back, and give each document's place and checksum."""
    tokenizer, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_path(spark, "token-ids")
    token_files.write_token_ids(_table(spark, corpus_dir, "documents"), tokenizer, path, end_id=0)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_ids(spark, path).select(F.col("document").alias("doc_id"), "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
