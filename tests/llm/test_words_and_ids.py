"""Spelling variants, source audit and token files against brute force on small made-up tables, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import range_coder, source_divergence, spelling_variants, token_files

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_near_pairs_are_complete_and_unique():
    rng = random.Random(1)
    for _ in range(100):
        words = sorted({"".join(rng.choices("abc", k=rng.randrange(6))) for _ in range(rng.randrange(60))})
        found = [tuple(sorted(p)) for p in spelling_variants.near_pairs(words)]
        assert sorted(found) == [p for p in combinations(words, 2) if one_edit(*p)]


def test_spelling_variants(spark):
    rng = random.Random(2)
    letters = "abéß"
    counts = {"".join(rng.choices(letters, k=rng.randrange(4, 8))): int(3 ** rng.uniform(0, 5)) for _ in range(1_500)}
    counts |= {"x" * 5_000: 3, "x" * 5_001: 9, "abab": 50, "rare5": 2}
    words = [w for w, n in counts.items() for _ in range(n)] + [None] * 3
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    vocabulary = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = defaultdict(list)
    for a, b in combinations(vocabulary, 2):
        if abs(len(a) - len(b)) < 2 and one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {w: min(x, key=lambda v: (-vocabulary[v], v)) for w, x in near.items()}
    forms = {w: f for w, f in forms.items() if vocabulary[f] >= 2 * vocabulary[w]}
    expected = set()
    for w, n in vocabulary.items():
        root = w
        while root in forms:
            root = forms[root]
        expected.add((w, forms.get(w), root, n, len(near[w]), vocabulary.get(forms.get(w))))
    found = spelling_variants.spelling_variants(table)
    assert {tuple(r) for r in found.collect()} == expected and len(forms) > 100
    assert spelling_variants.spelling_variants(table.limit(0)).isEmpty()


def test_words_are_letter_runs_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "ÄRGER don't ABC1É×", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert [r.word for r in spelling_variants.words_of(docs).collect()] == ["Ärger", "don", "t", "abc", "É×"]


def divergence(rows, least=3, most=200):
    """The report of ``source_divergence`` in plain Python."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {k for k, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for k, s in groups if k == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own, all_ = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            p = own[s]
            pairs = [(-sum((p[t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((p[t] - all_[t]) ** 2 // all_[t]), t) for t in kept if counts[lang, s][t] and p[t] > all_[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(listed, 1)}
    return out


@pytest.fixture(scope="module")
def sourced(spark):
    rng = random.Random(3)
    words = ["Ünder", "über", "x", *("".join(rng.choices("abcdE", k=3)) for _ in range(200))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(1, 60))), rng.choice(["en", "de"]), rng.choice("stuv")) for _ in range(150)]
    rows += [(None, None, None), ("a b", "fr", "s"), ("", "fr", "t"), ("1 2 3", "en", "digits"), *[("same same", None, "r")] * 4]
    return spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("own")).repartition(4), rows


@pytest.mark.parametrize("most", [3, 200])
def test_source_divergence(sourced, most):
    docs, rows = sourced
    assert {tuple(r) for r in source_divergence.source_divergence(docs, most_terms=most).collect()} == divergence(rows, most=most)


def test_terms_that_share_a_digest_are_told_apart(sourced):
    docs, rows = sourced
    found = source_divergence.source_divergence(docs, digest_bits=5)
    assert {tuple(r) for r in found.collect()} == divergence(rows)
    assert source_divergence.source_divergence(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("n", [0, 1, 2, 512, 513, 20_000])
def test_coded_ids_come_back(n):
    rng = np.random.default_rng(n)
    some = rng.zipf(1.3, n) % 50_000
    for ids in (np.zeros(n), rng.integers(0, range_coder.MOST_IDS, n), some, np.tile(some[:50], n // 50 + 1)[:n]):
        assert (range_coder.decode(range_coder.encode(ids.astype(np.uint32))) == ids).all()


def test_coding_gets_below_the_entropy_of_single_ids():
    rng = np.random.default_rng(5)
    follows = rng.integers(0, 1_000, (1_000, 3))
    ids = [0]
    for k in rng.choice(3, 200_000, p=[0.8, 0.1, 0.1]):
        ids.append(follows[ids[-1], k])
    shares = np.bincount(ids) / len(ids)
    entropy = -(shares[shares > 0] * np.log2(shares[shares > 0])).sum()
    assert 8 * len(range_coder.encode(np.array(ids, np.uint32))) < 0.6 * entropy * len(ids)


def test_damaged_blocks_and_large_ids_are_errors():
    block = range_coder.encode(np.arange(1_000, dtype=np.uint32))
    for damaged in (block[:-1], b"", block[:50] + bytes([block[50] ^ 1]) + block[51:]):
        with pytest.raises(ValueError):
            range_coder.decode(damaged)
    with pytest.raises(ValueError):
        range_coder.encode(np.array([range_coder.MOST_IDS], np.uint32))


TEXTS = [
    "", None, " ", "  a", "a  b", "a \nb", "a\n b", "x<|endoftext|>y z", "a <|endoftext|> b", " lead", "trail ", "a\xa0 b", "é ü ß", "don't I'll", "Ġx Ġy",
    "a b\x85 c", "\n\n x  \n y", "word " * 3_000, "z" * 20_000, "日本 語", "a b", "a b",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 2_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(k * 7 % 23, t, "own") for k, t in enumerate(TEXTS)] + [(None, "no id", "own"), (5, "same id", "own"), (5, "same id", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string").repartition(3)
    token_files.write_token_ids(docs, path, str(tmp_path / "ids"))
    found = sorted(token_files.read_token_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    keys = [-1 if r.document is None else r.document for r in found]
    assert keys == sorted(keys) and len(found) == len(rows)
    tokenizer, at = Tokenizer.from_file(path), 0
    expected = Counter((k, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for k, t, _ in rows)
    assert Counter((r.document, bytes(r.ids)) for r in found) == expected
    for r in found:
        assert r.start == at
        at += len(r.ids) // 4


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_ids(spark.createDataFrame([], "doc_id string, text string"), path, str(tmp_path / "ids"))
    assert token_files.read_token_ids(spark, str(tmp_path / "ids")).isEmpty()
