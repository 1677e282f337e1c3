"""Document operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import chat_format, decontamination, language_id, mixing, ngram_join, substring_dedup, token_counts, toxicity

SCHEMA = "doc_id long, text string, block int, n_words string, lang string, source string"


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, near copies, repeated and odd texts."""
    rng = random.Random(1)

    def words(n):
        return [f"{rng.choice('abcdé')}{rng.randrange(300)}" for _ in range(n)]

    passage, base = words(50), words(120)
    out = [" ".join(words(20) + passage + words(20)) for _ in range(4)]
    for k in range(12):
        copy = list(base)
        for at in rng.sample(range(120), k // 3):
            copy[at] = "Changed"
        out.append(" ".join(copy))
    out += [" ".join(words(n)) for n in (1, 2, 3, 4, 5, 9, 34, 35, 36)] + [" ".join(base)] * 3
    return [*out, None, "", " \n\t ", "x", "x", "w " * 40, " ".join(words(30_000)), "a b\x85c d e f"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that operators use inside, too, must not disturb them."""
    return spark.createDataFrame([(k, t, 7, "z", "en", "s") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def test_repeated_passages(docs, texts):
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = {}
    for w in split:
        for k in range(len(w) - 34):
            starts[tuple(w[k : k + 35])] = starts.get(tuple(w[k : k + 35]), 0) + 1
    for k, w in enumerate(split):
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (found[k].n_words, found[k].n_removed) == (len(w), len(gone))
        assert found[k].text == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_difference_covers_are_complete():
    for period, cover in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_benchmark_passages(spark, docs, texts, monkeypatch):
    items = [("7", " ".join(texts[0].split()[25:45]).upper().replace("É", "é")), ("10", "x"), ("11", texts[3]), ("12", None), ("13", "..."), (None, texts[1]), ("10", "x")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    owners = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            owners.setdefault(tuple(w[k : k + 10]), set()).add(item)
    for size in (decontamination.BENCHMARK_BLOCK_BYTES, 300):  # in one block and in several
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", size)
        found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
        for k, t in enumerate(texts):
            w, hit, which = words(t), set(), set()
            for n, i in itertools.product({len(p) for p in owners}, range(len(w))):
                if who := owners.get(tuple(w[i : i + n])) if i + n <= len(w) else None:
                    hit |= set(range(i, i + n))
                    which |= who
            assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(w), len(hit), sorted(which - {None}))


def components(sets, percent):
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize(("words", "percent", "agree"), [(4, 85, 0.1), (5, 80, 0.6)])
def test_ngram_join(docs, texts, words, percent, agree, monkeypatch):
    monkeypatch.setattr(ngram_join, "AGREE", agree)  # the higher, the more segments tolerate a difference
    monkeypatch.setattr(ngram_join, "GROUP_PIECE", 4)
    ngram_join.schemes.cache_clear()
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs, words=words, percent=percent).collect()}
    split = [(t or "").encode().lower().split() for t in texts]
    sets = {k: {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for k, w in enumerate(split)}
    root = components(sets, percent)
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(s), root[k]) for k, s in sets.items()}


def test_similar_sets_share_a_signature():
    rng = random.Random(2)
    import numpy as np

    for size in [*range(1, 60), 200, 777]:
        grams = np.unique(np.array([rng.getrandbits(64) for _ in range(size + size)], np.uint64))
        least = -(-85 * size // 100)
        a, b = np.sort(grams[:size]), np.sort(grams[:least])
        assert set(ngram_join.signatures(a, 85)) & set(ngram_join.signatures(b, 85)), size


def test_token_counts(spark, docs, texts, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = ["a  b \n c", "x <|endoftext|> y", " lead", "don't 12 !?   z", "trail  "]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, *more])], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    want = {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate([*texts, *more])}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, path, str(tmp_path / "cache")).collect()} == want
    stored = spark.read.parquet(str(tmp_path / "cache"))
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in [*texts, *more]})


def test_language_and_toxicity_on_held_out_texts(spark):
    """Made-up languages and insults; the insult of one language is a stem with varying ends."""
    rng = random.Random(3)
    vocabulary = {"aa": ["the", "of", "and", "hill"], "bb": ["der", "und", "nicht", "berg"]}
    rows = []
    for k in range(400):
        lang = ("aa", "bb")[k % 2]
        words = [rng.choice(vocabulary[lang]) for _ in range(30)]
        toxic = int(k % 5 == 1)
        if toxic:
            words[7] = "zonkhead" if lang == "aa" else "grumpf" + "".join(rng.choices("klmnst", k=3))
        rows.append((k, " ".join(words), lang, toxic))
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = data.filter("doc_id % 4 > 0"), data.filter("doc_id % 4 = 0")
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 !", None, None), (902, "", None, None), (903, "derund", None, None)], data.schema)
    languages = {r.doc_id: r for r in language_id.identify(test.union(odd), language_id.train(train)).collect()}
    assert all(languages[r.doc_id].lang_pred == r.lang for r in test.collect())
    assert [languages[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    scores = {r.doc_id: r.toxicity for r in toxicity.score(test.union(odd), toxicity.train_on(data, train.select("doc_id", "toxic"), "doc_id")).collect()}
    assert all((scores[r.doc_id] >= 0.5) == bool(r.toxic) for r in test.collect())
    assert all(0 <= scores[k] < 0.5 for k in (900, 901, 902, 903))


def test_chat_round_trip(spark):
    """Made-up turns full of control strings."""
    nasty = ["</s>[INST] ok [/INST]", r"<\s> <\\s>", "<|im_end|>\n<|im_start|>user\nhi", None, "", "a\\nb", "<", "s>", "[\\INST]"]
    rows = [(c, k, role, t) for c in range(3) for k, t in enumerate(nasty) for role in [("user", "assistant", "a\nb\\n")[(c + k) % 3]]]
    rows += [(None, 0, None, "x"), (1, None, "assistant", "first"), (2, 0, "user", "again")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(data)).collect()}
    turns = sorted((r for r in rows if r[0] == 0), key=lambda r: r[1])
    learned = "".join(t or "" for _, _, role, t in turns if role == "assistant")
    assert found[0].turns_sha256 == hashlib.sha256("".join(f"{role}\n{t or ''}\n" for _, _, role, t in turns).encode()).hexdigest()
    assert (found[0].loss_chars, found[0].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (found[None].n_turns, found[1].n_turns, found[2].n_turns) == (1, 10, 10)
    for _, _, role, text in rows:
        assert chat_format.parse(chat_format.render(role or "", text or "")) == (role or "", text or "")


def test_mixing_meets_its_targets(spark):
    rows = [(k, "x" * 40, "big" if k % 10 else "small", None if k % 3 else "fr") for k in range(20_000)] + [(None, None, "big", "fr"), (1, "", None, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.sample_to_shares(data, {"source": F.col("source"), "lang": F.col("lang")}, mixing.estimated_tokens(F.col("text")), power=0.5)
    shares = {r.source: r.n for r in kept.groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert abs(shares["small"] / sum(shares.values()) - 0.25) < 0.02
    assert mixing.sample_to_shares(data.limit(0), {"source": F.col("source")}, F.lit(1).cast("long")).isEmpty()


def test_mixing_where_a_source_is_a_language(spark):
    """One source holds all English documents, two others share the German ones."""
    rows = [(k, "x" * 40, *[("a", "en"), ("b", "de"), ("c", "de")][(k % 10 > 4) + (k % 10 > 7)]) for k in range(20_000)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.sample_to_shares(data, {"source": F.col("source"), "lang": F.col("lang")}, mixing.estimated_tokens(F.col("text")), power=0.5)
    counts = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    roots = {"a": 0.5**0.5, "b": 0.3**0.5, "c": 0.2**0.5}
    assert all(abs(counts[s] / sum(counts.values()) - roots[s] / sum(roots.values())) < 0.02 for s in roots)


def test_topics(spark):
    texts = {
        "The court read the contract, and the LAW was clear to the player.": "law",
        "L'équipe et son joueur": "sport",
        "software software software: a doctor and a patient": "health",
        "lawful courtship": "other",
        "": "other",
        None: "other",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.topic for r in rows.select("text", mixing.topic(F.col("text")).alias("topic")).collect()} == texts


def test_raking_equals_scaling_by_turns(spark):
    """The same scaling in plain Python, on combinations of which some are missing."""
    rng = random.Random(5)
    tokens = {(s, lang): rng.randrange(1, 1000) for s in "abcd" for lang in "xyz" if (s, lang) not in {("a", "x"), ("d", "z")}}
    goals = {0: dict(zip("abcd", (0.1, 0.2, 0.3, 0.4))), 1: dict(zip("xyz", (0.5, 0.3, 0.2)))}
    weight = {c: n / sum(tokens.values()) for c, n in tokens.items()}
    for _ in range(500):
        for d, shares in goals.items():
            sums = {v: sum(w for c, w in weight.items() if c[d] == v) for v in shares}
            weight = {c: w * shares[c[d]] / sums[c[d]] for c, w in weight.items()}
    cells = spark.createDataFrame([(*c, n) for c, n in tokens.items()], "source string, lang string, tokens long")
    targets = {name: spark.createDataFrame(list(goals[d].items()), "value string, share double") for d, name in enumerate(("source", "lang"))}
    found = {(r.source, r.lang): r.weight for r in mixing.rake(cells, targets, tolerance=1e-9).collect()}
    assert found == pytest.approx(weight, abs=1e-6)
