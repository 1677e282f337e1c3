"""Remove passages that occur more than once in a corpus.

A passage counts when ``window`` consecutive words also start anywhere else, in
another document or in the same one. Only windows at the positions of a
difference cover are hashed: for any two positions, some shift below the period
takes both to cover positions, so two equal passages always share an anchor at
the same place inside them. Documents are then extended around anchors that
occur twice: the full windows there are compared across the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopfloor.llm import sharing
from shopfloor.llm.hashing import window_hashes, word_hashes

# Perfect difference covers: every difference modulo the period occurs between two members.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14)}
_SCHEMA = "n_words long, n_removed long, text string"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _covered(positions: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mask of ``n`` items covered by runs of ``length`` that begin at ``positions``."""
    edges = np.bincount(positions, minlength=n + 1)[: n + 1] - np.bincount(positions + length, minlength=n + 1)[: n + 1]
    return np.cumsum(edges)[:n] > 0


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, period: int = 13
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces.

    Words are separated by ASCII white space and compared unchanged. A null or
    empty text has no words and gives an empty one. Repeated rows are separate
    documents, so each loses what it shares with the other. Windows are judged
    on the input, so all copies of a passage go. Other columns are ignored.
    """
    cover = np.array(COVERS[period])
    anchor = window - period + 1
    if anchor < 1:
        raise ValueError(f"a window of {window} words is too short for period {period}")
    blocks, parts = sharing.in_blocks(docs.select(id_col, text_col), text_col)

    def anchors_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(np.isin(np.arange(max(0, len(hashes) - anchor + 1)) % period, cover))
        return at, window_hashes(hashes, anchor)[at]

    def hashed(table: pa.Table) -> list[np.ndarray]:
        return [word_hashes(_words(t)) for t in table[text_col].to_pylist()]

    def joined(arrays: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *arrays])

    def candidates(docs_: list[np.ndarray], anchors: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per document, the windows around repeated anchors: positions and hashes."""
        found = [anchors_of(h) for h in docs_]
        known = sharing.repeated(joined([x for _, x in found]), parts, anchors)
        out = []
        for h, (at, values) in zip(docs_, found, strict=True):
            at = at[sharing.among(values, known)]
            near = np.flatnonzero(_covered(np.maximum(at - period + 1, 0), period, len(h))[: max(0, len(h) - window + 1)])
            out.append((near, window_hashes(h, window)[near] if len(near) else np.zeros(0, np.uint64)))
        return out

    def send_anchors(table: pa.Table) -> pa.Table:
        return sharing.messages(table["block"][0].as_py(), joined([anchors_of(h)[1] for h in hashed(table)]), parts)

    def send_windows(table: pa.Table, anchors: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        return sharing.messages(block, joined([x for _, x in candidates(hashed(table), anchors)]), parts)

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        by_step = [answered.filter(pc.equal(answered["step"], k)) for k in (1, 2)]
        texts = [_words(t) for t in table[text_col].to_pylist()]
        found = candidates([word_hashes(t) for t in texts], by_step[0])
        known = sharing.repeated(joined([x for _, x in found]), parts, by_step[1])
        rows = []
        for words, (at, values) in zip(texts, found, strict=True):
            gone = _covered(at[sharing.among(values, known)], window, len(words))
            kept = b" ".join([words[i] for i in np.flatnonzero(~gone)] if gone.any() else words)
            rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
        n_words, n_removed, kept_texts = zip(*rows)
        return pa.table(
            {id_col: table[id_col], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept_texts, pa.string())}
        )

    by_block = blocks.groupBy("block")
    anchors = sharing.answers(by_block.applyInArrow(send_anchors, sharing.MESSAGE))
    windows = sharing.answers(by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, sharing.MESSAGE))
    steps = anchors.selectExpr("*", "1 step").unionAll(windows.selectExpr("*", "2 step"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return by_block.cogroup(steps.groupBy("block")).applyInArrow(cut, f"`{id_col}` {id_type}, {_SCHEMA}")
