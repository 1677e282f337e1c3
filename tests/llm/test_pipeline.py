"""Stages of the corpus pipeline on repeated rows, repeated ids and null ids."""

from __future__ import annotations

import corpus_pipeline
from shopfloor.llm import decontamination

SCHEMA = "doc_id long, text string, source string, lang string"


def words(start: int, n: int = 40) -> str:
    return " ".join(f"w{k}" for k in range(start, start + n))


def kept(stage, spark, rows, corpus_dir=""):
    docs = spark.createDataFrame([(k, t, "s", "en") for k, t in rows], SCHEMA).repartition(3)
    out = stage(spark, docs, str(corpus_dir))
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    same, none, other = words(0), words(100), words(200)
    rows = [(1, same)] * 5 + [(2, same), (None, same), (2, other)] + [(None, none)] * 3 + [(3, None), (3, None), (None, "")]
    wanted = [(1, same), (2, other), (None, none), (3, None), (3, None), (None, "")]
    assert kept(corpus_pipeline.one_of_similar, spark, rows) == sorted(wanted, key=str)


def test_benchmark_hits_drop_only_their_rows(spark, tmp_path):
    spark.createDataFrame([(1, words(0, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    hit, clean = "see " + words(0, 12), words(100)
    rows = [(1, hit), (1, clean), (None, hit), (None, clean), (2, hit), (2, hit), (3, None)]
    assert kept(corpus_pipeline.without_benchmarks, spark, rows, tmp_path) == sorted([(1, clean), (None, clean), (3, None)], key=str)


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, tmp_path):
    items = ["Yes", "the answer", "it is", words(0, 12), "", None]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = ["yes, the answer is no", "yes the answer", "yes " * 12, words(0, 9) + " yes", "", None]
    leaked = ["YES!", "The answer.", "so " + words(2, 10)]
    found = kept(corpus_pipeline.without_benchmarks, spark, list(enumerate(clean + leaked)), tmp_path)
    assert found == sorted(enumerate(clean), key=str)


def test_words_are_counted_as_they_are_folded(spark):
    texts = ["a-b_c é1 \x00z\x7f9", "Ünder[x]{y}`z`@A", " ", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.n for r in rows.select("text", decontamination.word_count(rows.text).alias("n")).collect()}
    assert found == {t: len(decontamination.fold_words(t)) for t in texts}


def test_documents_without_ids_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, words(k), "a" if k % 10 else "b", "en") for k in range(2_000)], SCHEMA)
    shares = corpus_pipeline.mixed_sources(spark, docs, "").groupBy("source").count().collect()
    n = {r.source: r["count"] for r in shares}
    expected = 200 * 9**0.9  # all of the small source stay
    assert n["b"] == 200 and abs(n["a"] - expected) < 100


def test_stages_keep_given_columns_of_any_name(spark):
    """Columns named like those that the operators add, and one with a dot."""
    texts = [words(0), words(100), "write to jo@example.org now " + words(200), "½ ²", None]
    names = ["doc_id", "text", "source", "lang", "n_chars", "spans", "lang_pred", "lang_score", "a.b"]
    rows = [(k, t, "s", "en", 0, f"own {k}", f"own {k}", k, k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, names)
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.columns == names and sorted(map(tuple, known.collect())) == rows[:3]
    masked = corpus_pipeline.without_personal_data(spark, docs, "")
    found = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == names and len(found) == len(rows)
    assert found[2].text == "write to <email> now " + words(200) and found[2].n_chars == len(found[2].text)
    assert all(tuple(found[k])[5:] == rows[k][5:] for k in found)


def test_run_applies_all_stages(spark, tmp_path):
    leaked, copies = "see " + words(0, 12), words(300)
    texts = [leaked, copies, copies + " more", "mail jo@example.org " + words(500), "123", None]
    spark.createDataFrame([(k, t, "s", "en") for k, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, words(0, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.text for r in found.collect()} == {1: copies, 3: "mail <email> " + words(500)}


def test_all_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
