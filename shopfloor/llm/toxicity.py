"""Score documents for toxicity with a weighted finite-state grammar over clauses.

Words become classes (insult, threat, target, negation, reported speech). Three
transducers over classes, composed into one, then read each insult or threat:
as reported, as negated, or as aimed at someone. Readings add their weights. The
insults are learned from labelled documents as whole words or word stems; the
few closed word classes are listed here.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.batches import in_pieces
from shopfloor.llm.sampling import bounded_sample

_TOKENS = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
_STEMS = range(4, 8)

# Closed word classes in English, German, French and Spanish.
CLASSES = {
    "target": "you your he she they du dich ihr sie tu toi vous il elle tú vosotros usted ellos",
    "negation": "not never no nicht nie kein pas jamais nunca",
    "report": "said says wrote called sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
# Verbs of threats, as stems and the endings that each takes. Past forms tell of deeds and do not threaten.
THREATS = [
    ("kill hurt destroy beat", "- s ing"),
    ("töt schlag zerstör", "en e est et t"),
    ("tu frapp", "er e es era erai eras ant"),
    ("détrui", "re s t ra rai ras sant"),
    ("mat golpe", "ar o as a aré arás ará ando"),
    ("destru", "ir yo yes ye iré irás irá yendo"),
]
_CODES = {"target": "t", "negation": "n", "report": "r"}
READINGS = [f"{kind} {how}" for kind in ("i", "h") for how in ("plain", "aimed", "negated", "reported")]
# Weights that labelled documents move away from: a threat aimed at someone counts even if no example has one.
EXPECTED = {"h aimed": 8.0}


class Transducer:
    """A deterministic transducer that writes one symbol for each that it reads.

    ``rules`` maps (state, symbol) to (next state, written symbol). Without a rule
    the state stays and the symbol is passed on. It starts in the state "".
    """

    def __init__(self, rules: dict[tuple[str, str], tuple[str, str]]):
        self.rules = rules

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.rules.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """The composition: ``other`` reads what this one writes when it is given ``symbols``."""
        rules, names, todo = {}, {("", ""): ""}, [("", "")]
        while todo:
            pair = todo.pop()
            for symbol in symbols:
                mine, between = self.step(pair[0], symbol)
                theirs, written = other.step(pair[1], between)
                if (mine, theirs) not in names:
                    names[mine, theirs] = f"{mine}/{theirs}"
                    todo.append((mine, theirs))
                rules[names[pair], symbol] = names[mine, theirs], written
        return Transducer(rules)


# Symbols: insult, threat, target, negation, report, other word, comma, colon, end of sentence.
SYMBOLS = "ihtnr.,:;"
# A comma or colon right after a verb of speech, or a colon later in its clause, opens a quotation to the
# end of the sentence. Other punctuation ends a clause, written as "|".
_SPEECH = Transducer(
    {(state, mark): ("", "|") for state in ("", "told", "telling", "quoted") for mark in ",:;"}
    | {("told", ","): ("quoted", "|"), ("told", ":"): ("quoted", "|"), ("telling", ":"): ("quoted", "|"), ("quoted", ","): ("quoted", "|"), ("quoted", ":"): ("quoted", "|")}
    | {("", "r"): ("told", "r"), ("telling", "r"): ("told", "r")}
    | {("told", word): ("telling", word) for word in "tn."}
    | {(state, kind): ("telling" if state == "told" else state, f"{kind} reported") for state in ("told", "telling", "quoted") for kind in "ih"}
)
_NEGATION = Transducer({("", "n"): ("negated", "n"), ("negated", "|"): ("", "|"), ("negated", "i"): ("negated", "i negated"), ("negated", "h"): ("negated", "h negated")})
# An insult is aimed by a target before it, a threat by one after it in its clause, so a threat is written late.
_AIM = Transducer(
    {("", "t"): ("aimed", "t"), ("aimed", "|"): ("", "|"), ("", "i"): ("", "i plain"), ("aimed", "i"): ("aimed", "i aimed"), ("", "h"): ("threat", "."), ("aimed", "h"): ("threat", ".")}
    | {("threat", "t"): ("aimed", "h aimed"), ("threat", "|"): ("", "h plain"), ("threat", "h"): ("threat", "h plain"), ("threat", "i"): ("threat", "i aimed")}
)
GRAMMAR = _SPEECH.then(_NEGATION, SYMBOLS).then(_AIM, SYMBOLS)


class Lexicon(dict):
    """Word or punctuation -> symbol, remembered word by word; words of no class are ``.``."""

    def __init__(self, insults: set[str]):
        self.insults = frozenset(insults)
        self.fixed = {stem + end.strip("-"): "h" for stems, ends in THREATS for stem in stems.split() for end in ends.split()}
        self.fixed |= {w: _CODES[k] for k, words in CLASSES.items() for w in words.split()}

    def __missing__(self, token: str) -> str:
        if len(self) > 200_000:
            self.clear()
        if not token.isalpha():
            code = token if token in ",:" else ";"
        elif token in self.insults or any(token[:n] + "*" in self.insults for n in _STEMS):
            code = "i"
        else:
            code = self.fixed.get(token, ".")
        self[token] = code
        return code


def readings(text: str | None, lexicon: Lexicon) -> Counter:
    """How often each reading occurs in the text."""
    found: Counter = Counter()
    codes = "".join([lexicon[t] for t in _TOKENS.findall((text or "").lower())])
    if "i" in codes or "h" in codes:
        for sentence in codes.split(";"):
            if "i" in sentence or "h" in sentence:
                state = ""
                for symbol in sentence + ";":
                    state, written = GRAMMAR.rules[state, symbol]
                    if len(written) > 1:
                        found[written] += 1
    return found


def _features(found: Counter) -> list[float]:
    return [1.0, *(np.log1p(found[r]) for r in READINGS)]


def learn_insults(texts: list[tuple[int, str]], least: int = 3) -> set[str]:
    """Words and stems (``stem*``) that toxic documents use and others do not.

    An entry needs ``least`` toxic documents and as many pairs of neighbouring
    words, so a rare word of a document with many copies is none. Whole words with
    twice as many of both are taken; others are chosen greedily: the entry that
    explains the most toxic documents not yet explained, then the one in most
    toxic documents, whole words before stems.
    """
    toxic, clean, read = [], Counter(), []
    for label, text in texts:
        tokens = _TOKENS.findall(text.lower())
        words = set(tokens)
        entries = words | {w[:n] + "*" for w in words for n in _STEMS if len(w) >= n}
        if label:
            toxic.append(entries)
            read.append([t for t in tokens if t.isalpha()])
        else:
            clean.update(entries)
    users: dict[str, set[int]] = {}
    for k, entries in enumerate(toxic):
        for e in entries:
            users.setdefault(e, set()).add(k)
    users = {e: u for e, u in users.items() if len(u) >= least and clean[e] <= 0.002 * len(u) and e[0].isalpha()}
    around: dict[str, set[tuple[str, str]]] = {e: set() for e in users}
    for tokens in read:
        for before, word, after in zip(["", *tokens], tokens, [*tokens[1:], ""]):
            for e in (word, *(word[:n] + "*" for n in _STEMS if len(word) >= n)):
                if e in around:
                    around[e].add((before, after))
    users = {e: u for e, u in users.items() if len(around[e]) >= least}
    support = {e: len(u) * (0.9 if e.endswith("*") else 1) for e, u in users.items()}
    chosen = {e for e, u in users.items() if not e.endswith("*") and min(len(u), len(around[e])) >= 2 * least}
    explained = set().union(*(users[e] for e in chosen))
    users = {e: left for e, u in users.items() if (left := u - explained)}
    while users:
        best = max(users, key=lambda e: (len(users[e]) * (0.9 if e.endswith("*") else 1), support[e], len(e), e))
        chosen.add(best)
        gone = users.pop(best)
        users = {e: left for e, u in users.items() if (left := u - gone)}
    return chosen


class Grammar:
    """Learned insults and the weight of each reading."""

    def __init__(self, texts: list[tuple[int, str]]):
        self.lexicon = Lexicon(learn_insults(texts))
        x = np.array([_features(readings(t, self.lexicon)) for _, t in texts]).reshape(-1, len(READINGS) + 1)
        y = np.array([label for label, _ in texts], float)
        expected = np.array([0.0, *(EXPECTED.get(r, 0.0) for r in READINGS)])
        self.weights = expected.copy()
        penalty = np.diag([1e-3] + [0.1] * len(READINGS))
        for _ in range(25):  # Newton steps of a logistic regression, penalised for leaving the expected weights
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (p - y) + penalty @ (self.weights - expected)
            self.weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(_features(readings(text, self.lexicon)), self.weights))))


def train_on(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str = "text", label_col: str = "toxic", docs_per_label: int = 2000) -> Grammar:
    """Learn from about ``docs_per_label`` labelled documents of each label, 1 and 0.

    Null labels and texts are left out. The sample is drawn from the labels, so
    only its texts are read into the model.
    """
    labelled = labels.select(id_col, F.col(label_col).cast("int").alias("label")).dropna()
    chosen = bounded_sample(labelled, "label", docs_per_label, id_col)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("label", text_col).dropna()
    return Grammar([tuple(r) for r in rows.collect()])


def score(docs: DataFrame, model: Grammar, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document. Null and empty texts score as texts without a match."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            scores = pa.array([model.score(t) for t in batch.column(text_col).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in names} | {"toxicity": scores})

    kept = docs.drop("toxicity")
    names = kept.columns
    return kept.mapInArrow(scored, kept.withColumn("toxicity", F.lit(0.0)).schema)
