"""Identify the language of documents: known words first, then shorter and shorter letter groups."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.batches import in_pieces
from shopfloor.llm.sampling import bounded_sample

_LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
LONGEST_GROUP = 4
_WORDS_KEPT = 200_000


class WordScores(dict):
    """Word -> row number in ``rows``, which holds a log frequency per language.

    A word seen in training has its own frequencies. Any other word takes the
    mean over its letter groups of the greatest length of which one is known,
    with ``^`` and ``$`` for its ends. Words are looked up once and kept, up to
    ``_WORDS_KEPT`` of them.
    """

    def __init__(self, texts: Iterable[tuple[str, str]]):
        words: dict[str, Counter] = {}
        for language, text in texts:
            words.setdefault(language, Counter()).update(_LETTERS.findall(text.lower()))
        self.languages = sorted(words)
        self.tables = [self._log_frequencies([words[k] for k in self.languages])]
        for n in range(1, LONGEST_GROUP + 1):
            groups = []
            for language in self.languages:
                groups.append(Counter())
                for word, count in words[language].items():
                    for g in self._groups(word, n):
                        groups[-1][g] += count
            self.tables.append(self._log_frequencies(groups))
        self.unknown = np.full(len(self.languages), -math.log(len(self.languages) or 1))
        self.clear()

    @staticmethod
    def _groups(word: str, n: int) -> list[str]:
        word = f"^{word}$"
        return [word[k : k + n] for k in range(len(word) - n + 1)]

    @staticmethod
    def _log_frequencies(counts: list[Counter]) -> dict[str, tuple[float, ...]]:
        keys = sorted(set().union(*counts))
        found = np.array([[c[k] for k in keys] for c in counts]).reshape(len(counts), len(keys)).T + 0.5
        return dict(zip(keys, map(tuple, np.log(found / found.sum(axis=0)).tolist()), strict=True))

    def clear(self) -> None:
        super().clear()
        self.rows = np.zeros((1024, len(self.languages)))

    def __missing__(self, word: str) -> int:
        row = self.tables[0].get(word)
        for n in range(LONGEST_GROUP, 0, -1):
            if row is not None:
                break
            table = self.tables[n]
            known = [table[g] for g in self._groups(word, n) if g in table]
            row = [sum(x) / len(known) for x in zip(*known)] if known else None
        at = self[word] = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate((self.rows, np.zeros_like(self.rows)))
        self.rows[at] = self.unknown if row is None else row
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall((text or "").lower())
        # The pattern also takes number signs such as "½"; they are no letters.
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if len(self) > _WORDS_KEPT:
            self.clear()
        at = [self[w] for w in words]  # may replace self.rows
        total = self.rows[at].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 400) -> WordScores:
    """Learn from about ``docs_per_language`` documents of each language; null texts and languages are left out."""
    rows = labelled.select(lang_col, text_col).dropna()
    return WordScores(bounded_sample(rows, lang_col, docs_per_language, text_col).collect())


def identify(docs: DataFrame, model: WordScores, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the probability of that language) to every document.

    A null text or one without letters gives ``und`` and 0. Ties go to the first
    language in alphabetical order. Existing columns of these names are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = [model.predict(t) for t in batch.column(text_col).to_pylist()]
            columns = {n: batch.column(n) for n in names}
            columns["lang_pred"] = pa.array([x for x, _ in found], pa.string())
            columns["lang_score"] = pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    kept = docs.drop("lang_pred", "lang_score")
    names = kept.columns
    schema = kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)
