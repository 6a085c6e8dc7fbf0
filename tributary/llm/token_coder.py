"""Adaptive arithmetic coding of token ids.

A block of ids is laid out in lanes of equal length that advance together, one
id of every lane at a time, so each step is a few array operations. The model
belongs to the block and learns from all lanes: how often each id occurs
(order 0), which id last followed the previous one (order 1) and the previous
two (order 2), and how often such predictions came true at each level of
confidence. Their mixture sets the interval that a range coder narrows each
lane to. The decoder repeats the same steps. Nothing outlives a block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids of a lane; more lanes run faster, longer ones learn a little better.
LANE_LENGTH = 128
TOTAL_BITS, COUNT_BITS = 24, 20
LEVEL_BITS = 3
LEVELS = 1 << LEVEL_BITS
#: Most that both predictions may take; the rest leaves every id an interval, as it exceeds 2**(COUNT_BITS - TOTAL_BITS).
MOST_SHARE = 0.93
PAIR_BITS = 18
#: How much the ids seen must grow before their counts are cumulated anew.
REFRESH = 1.15
#: The level after a prediction that was wrong or right, by twice the level plus the outcome.
NEXT_LEVEL = np.array([after for level in range(LEVELS) for after in (level >> 1, min(level + 1, LEVELS - 1))])
WORD = np.uint64(32)
NARROW = np.uint64(1 << 32)
HEADER = struct.Struct("<4sIIII")
MAGIC = b"TKB2"


class Mixture:
    """Predictions for the next id of every lane, after the ids seen so far."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.counts = np.zeros(vocabulary, np.int64)
        self.uncounted: list[np.ndarray] = []
        self.seen, self.refreshed = 0, -1
        # What each order goes by, and for each such context the expected id and how far to trust it.
        self.contexts = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]
        self.expected = [np.zeros(vocabulary, np.int64), np.zeros(1 << PAIR_BITS, np.int64)]
        self.outcomes = np.tile([3.0, 1.0], (2, LEVELS))

    def predict(self) -> None:
        """Set the guesses of both orders, their shares of the interval, and the cumulated order-0 counts."""
        if self.seen > REFRESH * self.refreshed:
            if self.uncounted:
                self.counts += np.bincount(np.concatenate(self.uncounted), minlength=self.vocabulary)
                self.uncounted = []
            spread = (self.counts * ((1 << COUNT_BITS) - self.vocabulary)) // max(self.seen, 1) + 1
            self.cumulated = np.zeros(self.vocabulary + 1, np.uint64)
            np.cumsum(spread, out=self.cumulated[1:], dtype=np.uint64)
            self.refreshed = self.seen
        known = [table.take(at) for table, at in zip(self.expected, self.contexts)]
        self.guesses = [k >> LEVEL_BITS for k in known]
        self.levels = [k & (LEVELS - 1) for k in known]
        wrong, right = self.outcomes[:, 0::2], self.outcomes[:, 1::2]
        chance = MOST_SHARE * right / (right + wrong)
        shares1 = np.outer(MOST_SHARE - chance[1], chance[0]).ravel()
        masses1, masses2 = ((share * (1 << TOTAL_BITS)).astype(np.uint64) + np.uint64(1) for share in (shares1, chance[1]))
        self.mass1 = masses1.take(self.levels[1] * LEVELS + self.levels[0])
        self.mass2 = masses2.take(self.levels[1])
        self.guessed = self.mass1 + self.mass2
        # Where both orders expect the same id, it gets both shares.
        np.copyto(self.mass2, self.guessed, where=self.guesses[0] == self.guesses[1])
        self.mass0 = np.uint64(1 << TOTAL_BITS) - self.guessed

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the interval of each lane's id."""
        low = (self.cumulated.take(ids) * self.mass0) >> np.uint64(COUNT_BITS)
        width = ((self.cumulated.take(ids + 1) * self.mass0) >> np.uint64(COUNT_BITS)) - low
        start = self.guessed + low
        hit1, hit2 = (guess == ids for guess in self.guesses)
        np.copyto(start, self.mass2, where=hit1)
        np.copyto(width, self.mass1, where=hit1)
        np.copyto(start, np.uint64(0), where=hit2)
        np.copyto(width, self.mass2, where=hit2)
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's ``value``."""
        ids = np.where(value < self.mass2, self.guesses[1], self.guesses[0])
        other = np.flatnonzero(value >= self.guessed)
        rest = value[other] - self.guessed[other]
        count = (((rest + np.uint64(1)) << np.uint64(COUNT_BITS)) - np.uint64(1)) // self.mass0[other]
        ids[other] = np.minimum(np.searchsorted(self.cumulated, count, "right") - 1, self.vocabulary - 1)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        self.uncounted.append(ids)
        self.seen += len(ids)
        for order in (0, 1):
            guess, level = self.guesses[order], self.levels[order]
            outcome = 2 * level + (guess == ids)
            self.outcomes[order] += np.bincount(outcome, minlength=2 * LEVELS)
            kept = np.where(level < 2, ids, guess)
            self.expected[order][self.contexts[order]] = kept * LEVELS + NEXT_LEVEL.take(outcome)
        pair = (self.contexts[0] * 0x9E3779B1) ^ (ids * 0x85EBCA6B)
        self.contexts = [ids, (pair >> 7) & ((1 << PAIR_BITS) - 1)]


def _carry(words: np.ndarray, lanes: np.ndarray, last: np.ndarray) -> None:
    """Add one to the number that each lane's words up to ``last`` spell."""
    while len(lanes):
        words[lanes, last] += np.uint32(1)
        over = words[lanes, last] == 0
        lanes, last = lanes[over], last[over] - 1


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ``ids`` (below ``vocabulary``) as one self-contained block with a checksum."""
    ids = np.ascontiguousarray(ids, np.int64)
    lanes = -(-len(ids) // LANE_LENGTH)
    head = HEADER.pack(MAGIC, len(ids), lanes, vocabulary, zlib.crc32(ids.astype("<u4")))
    if not lanes:
        return head
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    model = Mixture(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words = np.zeros((lanes, steps + 2), np.uint32)
    used = np.zeros(lanes, np.int64)
    for column in np.ascontiguousarray(table.reshape(lanes, steps).T):
        model.predict()
        start, width = model.interval(column)
        span >>= np.uint64(TOTAL_BITS)
        start *= span
        low += start
        span *= width
        over = np.flatnonzero(low < start)
        _carry(words, over, used[over] - 1)
        at = np.flatnonzero(span < NARROW)
        words[at, used[at]] = low[at] >> WORD
        used[at] += 1
        low[at] <<= WORD
        span[at] <<= WORD
        model.learn(column)
    for half in (low >> WORD, low & (NARROW - np.uint64(1))):
        words[np.arange(lanes), used] = half
        used += 1
    body = words[np.arange(words.shape[1]) < used[:, None]]
    return head + used.astype("<u2").tobytes() + body.astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of one block; raises ValueError if they do not agree with its checksum."""
    magic, size, lanes, vocabulary, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token block")
    if not lanes:
        return np.zeros(0, np.int64)
    steps = -(-size // lanes)
    used = np.frombuffer(block, "<u2", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=HEADER.size + 2 * lanes).astype(np.uint64)
    at = np.cumsum(used) - used
    # How far each lane's number lies above the start of its interval.
    above = (words[at] << WORD) | words[at + 1]
    at += 2
    model = Mixture(lanes, vocabulary)
    span = np.full(lanes, ~np.uint64(0))
    found = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        span >>= np.uint64(TOTAL_BITS)
        ids = found[step] = model.find(np.minimum(above // span, np.uint64((1 << TOTAL_BITS) - 1)))
        start, width = model.interval(ids)
        above -= start * span
        span *= width
        lane = np.flatnonzero(span < NARROW)
        # A damaged block may ask for more words than there are; its checksum then tells.
        above[lane] = (above[lane] << WORD) | words.take(at[lane], mode="clip")
        at[lane] += 1
        span[lane] <<= WORD
        model.learn(ids)
    ids = found.T.reshape(-1)[:size]
    if zlib.crc32(ids.astype("<u4")) != checksum:
        raise ValueError("token block is damaged: its checksum does not match")
    return ids
