"""Compress sequences of small integers, such as token ids, by an adaptive range coder.

The next id is predicted from the two ids before it, from the one before it, and
from how often each id occurred. How much of the range each prediction gets
follows from how often predictions of the same confidence came true. All of this
is learned within a block, so each block can be read alone.

A block is cut into lanes of equal length that are coded side by side, one id of
each lane at a time. They share one model, which changes only between spans of
steps, so that writer and reader meet every id with the same state of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

MOST_IDS = 1 << 19  # ids are below this
_STEPS_PER_LANE, _SPAN = 512, 1 << 16
_WEIGHT_BITS, _COUNT_BITS, _PAIR_BITS = 12, 20, 18
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_U16, _U20, _U32, _U48 = (np.uint64(n) for n in (16, 20, 32, 48))
_ID = (1 << 20) - 1


class _Model:
    """Predictions of order 0 to 2 and their weights."""

    def __init__(self, n_ids: int):
        self.seen = np.zeros(n_ids, np.int64)
        # Per context the predicted id, with its confidence (0 to 3) in the bits above.
        self.after_one = np.zeros(n_ids, np.int64)
        self.after_two = np.zeros(1 << _PAIR_BITS, np.int64)
        self.outcomes = np.full((32, 3), 0.4)
        self._share()

    def _share(self) -> None:
        """Turn counts into whole shares of the range: 2**20 over all ids, 2**12 over the predictions."""
        room = (1 << _COUNT_BITS) - len(self.seen)
        sizes = 1 + self.seen * room // max(1, int(self.seen.sum()))
        sizes[self.seen.argmax()] += (1 << _COUNT_BITS) - sizes.sum()
        self.sizes = sizes.astype(np.uint64)
        self.starts = (np.cumsum(sizes) - sizes).astype(np.uint64)
        scaled = self.outcomes / self.outcomes.sum(axis=1, keepdims=True) * ((1 << _WEIGHT_BITS) - 3)
        self.two, self.one = (1 + scaled[:, :2].astype(np.uint64)).T.copy()

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Context of two ids, both predicted ids, and the number of the weights to use."""
        pair = (before * 0x9E3779B1 + last * 0x85EBCA6B) >> 14 & ((1 << _PAIR_BITS) - 1)
        two, one = self.after_two[pair], self.after_one[last]
        by_two, by_one = two & _ID, one & _ID
        return pair, by_two, by_one, (two >> 20) * 8 + (one >> 20) * 2 + (by_two == by_one)

    def learn(self, ids: np.ndarray, pair: np.ndarray, last: np.ndarray, case: np.ndarray, outcome: np.ndarray) -> None:
        """Take in a span of ids with their contexts and which prediction had each right."""
        self.seen += np.bincount(ids.ravel(), minlength=len(self.seen))
        self.outcomes += np.bincount((case * 3 + outcome).ravel(), minlength=self.outcomes.size).reshape(self.outcomes.shape)
        place = np.arange(ids.size) << 20
        for table, context in ((self.after_two, pair), (self.after_one, last)):
            found = np.sort((context.ravel() << 40) | place | ids.ravel())
            context = found >> 40
            latest = np.append(context[1:] != context[:-1], True)
            at, new = context[latest], found[latest] & _ID
            old = table[at]
            sure, same = old >> 20, (old & _ID) == new
            kept = old + np.where(same, sure < 3, -1) * (1 << 20)
            table[at] = np.where((sure > 1) | (same & (sure > 0)), kept, new | (1 << 20))
        self._share()


def _spans(steps: int, lanes: int) -> Iterator[tuple[int, int]]:
    """Spans of steps between which the model learns: short at first, then about ``_SPAN`` ids each."""
    at, size = 0, 1
    while at < steps:
        yield at, min(steps, at + size)
        at, size = at + size, min(2 * size, max(1, _SPAN // lanes))


def _settled(low: np.ndarray, width: np.ndarray) -> Iterator[np.ndarray]:
    """Shift out 16 bits of lanes whose range got narrow, and name these lanes just before, until all have room again.

    The top 16 bits are done once both ends of the range agree on them. A range
    that straddles a border while it gets too narrow is cut at that border.
    """
    at = np.flatnonzero(width < _TOP)
    while len(at):
        bottom, size = low[at], width[at]
        stuck = (bottom ^ (bottom + size)) >= _TOP
        if stuck.any():
            size = np.where(stuck & (size < _BOTTOM), -bottom & (_BOTTOM - np.uint64(1)), size)
            go = ~stuck | (width[at] < _BOTTOM)
            at, bottom, size = at[go], bottom[go], size[go]
        yield at
        size <<= _U16
        low[at], width[at] = bottom << _U16, size
        at = at[size < _BOTTOM]


def encode(ids: np.ndarray) -> bytes:
    """One block: its checksum, sizes, and the coded ids."""
    n_ids = int(ids.max(initial=0)) + 1
    if n_ids > MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    lanes = min(_SPAN, -(-len(ids) // _STEPS_PER_LANE))
    steps = -(-len(ids) // lanes) if lanes else 0
    table = np.zeros((lanes, steps + 2), np.int64)  # two ids 0 go before each lane
    padded = np.zeros(lanes * steps, np.int64)
    padded[: len(ids)] = ids
    table[:, 2:] = padded.reshape(lanes, steps)
    table = np.ascontiguousarray(table.T)
    model = _Model(n_ids)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, ends = np.zeros((lanes, 3 * steps + 4), np.uint16), np.zeros(lanes, np.int64)
    for a, b in _spans(steps, lanes):
        now, last = table[a + 2 : b + 2], table[a + 1 : b + 1]
        pair, by_two, by_one, case = model.predict(table[a:b], last)
        outcome = np.where(now == by_two, 0, np.where(now == by_one, 1, 2))
        two, one = model.two[case], model.one[case]
        rest = np.uint64(1 << _WEIGHT_BITS) - two - one
        start = np.choose(outcome, (np.zeros_like(two), two << _U20, ((two + one) << _U20) + rest * model.starts[now]))
        size = np.choose(outcome, (two << _U20, one << _U20, rest * model.sizes[now]))
        for k in range(b - a):
            unit = width >> _U32
            low += start[k] * unit
            width = size[k] * unit
            for at in _settled(low, width):
                out[at, ends[at]] = low[at] >> _U48
                ends[at] += 1
        model.learn(now, pair, last, case, outcome)
    for shift in (48, 32, 16, 0):
        out[np.arange(lanes), ends] = low >> np.uint64(shift)
        ends += 1
    coded = out[np.arange(out.shape[1]) < ends[:, None]]
    body = np.array([len(ids), n_ids, lanes, steps], "<u4").tobytes() + ends.astype("<u4").tobytes() + coded.astype("<u2").tobytes()
    return np.array([zlib.crc32(body)], "<u4").tobytes() + body


def decode(block: bytes) -> np.ndarray:
    """The ids of one block. A block that fails its checksum raises a ValueError."""
    check, body = np.frombuffer(block[:4], "<u4"), memoryview(block)[4:]
    if len(check) != 1 or zlib.crc32(body) != check[0]:
        raise ValueError("damaged block: its checksum does not fit")
    total, n_ids, lanes, steps = np.frombuffer(body[:16], "<u4").tolist()
    sizes = np.frombuffer(body[16 : 16 + 4 * lanes], "<u4").astype(np.int64)
    coded = np.frombuffer(body[16 + 4 * lanes :], "<u2").astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    model = _Model(n_ids)
    low, width, value = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    for _ in range(4):
        value = (value << _U16) | coded[at]
        at += 1
    table = np.zeros((steps + 2, lanes), np.int64)
    for a, b in _spans(steps, lanes):
        id_at = np.repeat(np.arange(n_ids), model.sizes.astype(np.int64))
        pairs, cases, outcomes = (np.zeros((b - a, lanes), np.int64) for _ in range(3))
        for k in range(a, b):
            pair, by_two, by_one, case = model.predict(table[k], table[k + 1])
            two, one = model.two[case], model.one[case]
            known = (two + one) << _U20
            rest = np.uint64(1 << _WEIGHT_BITS) - two - one
            unit = width >> _U32
            target = (value - low) // unit
            outcome = (target >= two << _U20).astype(np.uint64) + (target >= known)
            now = np.where(outcome == 0, by_two, by_one)
            start, size = (two << _U20) * outcome, np.where(outcome == 0, two, one) << _U20
            other = np.flatnonzero(outcome == 2)
            share, base = rest[other], known[other]
            # Exact in floating point: both numbers are below 2**32.
            found = id_at[((target[other] - base) / share).astype(np.int64)]
            now[other] = found
            start[other], size[other] = base + share * model.starts[found], share * model.sizes[found]
            low += start * unit
            width = size * unit
            for more in _settled(low, width):
                value[more] = (value[more] << _U16) | coded[at[more]]
                at[more] += 1
            table[k + 2] = now
            pairs[k - a], cases[k - a], outcomes[k - a] = pair, case, outcome
        model.learn(table[a + 2 : b + 2], pairs, table[a + 1 : b + 1], cases, outcomes)
    return table[2:].T.ravel()[:total].astype(np.uint32)
