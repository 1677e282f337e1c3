"""Group spelling variants: words that differ by one letter, each led to its most frequent form.

Near words are those that an acceptor of the vocabulary, a transducer that makes
one edit, and the acceptor again let through together. One edit leaves the first
or the last half of a word as it is. The vocabulary is therefore dealt by the
state that its first half leads to, and once more, read from the end, by its
last half. Each such part has a minimised acceptor of its own, whose states keep
what follows an edit for all words that pass through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_columns import lower_ascii, matches
from shopfloor.operators.relational import join_per_key
from shopfloor.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"


class Acceptor:
    """The smallest deterministic acceptor of some sorted distinct words."""

    def __init__(self, words: list[str]):
        self.states: list[tuple[bool, tuple[tuple[str, int], ...]]] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[words[:1] == [""], []]]
        before = ""
        for word in [*filter(None, words), ""]:
            shared = len(commonprefix((before, word)))
            while len(path) > shared + 1:  # states that no later word can change
                final, edges = path.pop()
                state = (final, tuple(edges))
                if state not in known:
                    known[state] = len(self.states)
                    self.states.append(state)
                path[-1][1][-1] = (path[-1][1][-1][0], known[state])
            for letter in word[shared:]:
                path[-1][1].append((letter, -1))
                path.append([False, []])
            path[-1][0] |= word != ""
            before = word
        self.root = len(self.states)
        self.states.append((path[0][0], tuple(path[0][1])))
        self._edits: dict[int, list[tuple[str, str]]] = {}

    def common(self, a: int, b: int) -> list[str]:
        """What both states accept."""
        out, todo = [], [(a, b, "")]
        while todo:
            a, b, text = todo.pop()
            (final_a, edges_a), (final_b, edges_b) = self.states[a], self.states[b]
            if final_a and final_b:
                out.append(text)
            if len(edges_a) == 1 == len(edges_b):
                todo += [(edges_a[0][1], edges_b[0][1], text + edges_a[0][0])] if edges_a[0][0] == edges_b[0][0] else []
            else:
                others = dict(edges_b)
                todo += [(to, others[letter], text + letter) for letter, to in edges_a if letter in others]
        return out

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs accepted from here that differ in their first letter and otherwise by one edit, the shorter first."""
        if state not in self._edits:
            final, edges = self.states[state]
            out = []
            for (x, to_x), (y, to_y) in combinations(edges, 2):
                out += [(x + rest, y + rest) for rest in self.common(to_x, to_y)]
            for x, to in edges:  # x is added; what follows it is accepted here, too
                if len(edges) > 1 or final:
                    out += [(rest, x + rest) for rest in self.common(state, to) if rest[:1] != x]
            self._edits[state] = out
        return self._edits[state]


def near_pairs(words: list[str], depth: int | None = None) -> Iterator[tuple[str, str]]:
    """Pairs of sorted distinct words that are one edit apart, the shorter first; each pair once.

    With ``depth``, only those that differ within their first ``depth`` letters.
    """
    acceptor = Acceptor(words)
    path, before = [acceptor.root], None
    for word in words:
        shared = -1 if before is None else len(commonprefix((before, word)))
        del path[max(shared, 0) + 1 :]
        for letter in word[len(path) - 1 :]:
            path.append(next(to for x, to in acceptor.states[path[-1]][1] if x == letter))
        for at in range(shared + 1, min(len(path), depth if depth is not None else len(path))):
            for x, y in acceptor.edits(path[at]):
                yield word[:at] + x, word[:at] + y
        before = word


def _nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each part, how many near words it has there and which is the most frequent."""

    def rows() -> Iterator[tuple[bool, str, str, int]]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("from_end", "half", "rest", "n")), strict=True)

    def found() -> Iterator[tuple[str, int, int, str]]:
        for (from_end, half), part in groupby(rows(), itemgetter(0, 1)):
            counts = {rest: n for _, _, rest, n in part}
            longest = len(half) + 2  # two words of this length meet in another part
            best: dict[str, list] = {}
            for pair in near_pairs(sorted(counts), len(half) if from_end else None):
                if len(pair[0]) < longest:
                    for word, near in (pair, pair[::-1]):
                        candidate = (-counts[near], near)
                        entry = best.setdefault(word, [0, candidate])
                        entry[0] += 1
                        entry[1] = min(entry[1], candidate)
            whole = (lambda rest: rest + half) if from_end else (lambda rest: half + rest)
            for word, (number, (n, near)) in best.items():
                yield whole(word), number, -n, whole(near)

    out: list[tuple] = []
    for row in found():
        out.append(row)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "n_near", "near_n", "near"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "n_near", "near_n", "near"])


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for every run of Latin letters of every text, with A-Z in lower case."""
    return docs.select(id_col, F.explode(matches(F.col(text_col), LETTERS)).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The vocabulary of ``words``, one row per occurrence, with the form that each word is a variant of.

    Words need ``least_length`` characters (4 at least) and ``least_count``
    occurrences; nulls are left out. Returns ``word``, ``form``, ``root``, ``n``
    (occurrences), ``n_near`` (near words) and ``form_n``. The form is the near
    word with the most occurrences, of equal ones the first in code-point order,
    if it occurs ``ratio`` times as often; else null. The root is where
    following forms ends.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("words need four characters or more, forms twice the occurrences or more")
    counted = words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    counted = cut_lineage(counted.filter((F.col("n") >= least_count) & (F.char_length("word") >= least_length)))

    # A pair whose shorter word has 2j or 2j + 1 letters meets by halves of j letters.
    length, word = F.char_length("word"), F.col("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2))).cast("array<int>")
    sized = counted.select("word", "n", length.alias("length"), F.explode(halves).alias("j"))
    ends = F.explode(F.array(F.lit(False), F.lit(True))).alias("from_end")
    dealt = sized.select("*", ends).select(
        "from_end", "n",
        F.when(F.col("from_end"), F.substring(word, F.col("length") - F.col("j") + 1, F.col("j"))).otherwise(F.substring(word, F.lit(1), F.col("j"))).alias("half"),
        F.when(F.col("from_end"), F.substring(word, F.lit(1), F.col("length") - F.col("j"))).otherwise(F.substring(word, F.col("j") + 1, F.col("length"))).alias("rest"),
    )
    parts = dealt.repartition("from_end", "half").sortWithinPartitions("from_end", "half")
    near = parts.select("from_end", "half", "rest", "n").mapInArrow(_nearest, "word string, n_near long, near_n long, near string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    formed = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.n")).alias("n"))).alias("to"),
    )
    formed = cut_lineage(formed.select("word", "n", "n_near", F.col("to.form").alias("form"), F.col("to.n").alias("form_n")))

    # Each form at least doubles the occurrences, so no chain is longer than the bits of the greatest count.
    links = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = int(formed.agg(F.max("n")).first()[0] or 1).bit_length()
    for _ in range(steps.bit_length()):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(join_per_key(links, further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
