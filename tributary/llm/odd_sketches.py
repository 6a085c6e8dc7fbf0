"""Sets of word shingles, their MinHash samples, and odd sketches of these.

An odd sketch is a bitmap that flips one bit per sample. Samples that two sets
share flip the same bit in both, so the XOR of two sketches counts, but for
the odd collision, the samples in which the sets differ. That tells high
similarities apart far better than comparing as many bits of single samples.
"""

from __future__ import annotations

import numpy as np

#: Samples and bits of a sketch.
BINS, BITS = 1024, 1024
#: A link is found unless all bands differ: at a similarity of 0.85 one in two million is missed.
BANDS, ROWS = 25, 5
#: How far an estimate may lie below the wanted similarity: five standard deviations.
SLACK = 0.08
ODD = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(20).integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
SHIFTS = np.random.default_rng(21).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-mixed permutation of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Ascending hashes of the distinct shingles of ``text`` (fewer words: the whole sequence; none: empty)."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    whole = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        whole = mixed(whole ^ hashes[k:k + len(whole)]) + np.uint64(k)
    return np.unique(whole)


def set_code(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))])).view(np.int64)[0])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band of MinHash values."""
    values = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 2048):
        part = values[start:start + 2048, None] * FACTORS
        part += SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys ^ rows[:, k]) + np.uint64(k)
    return keys.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[int, bytes]:
    """Number of samples, and the sketch. The samples are the least hashes of the shingles that fall into each bin."""
    values = np.sort(mixed(shingles + ODD))
    bins = values >> np.uint64(54)
    first = np.ones(len(values), bool)
    first[1:] = bins[1:] != bins[:-1]
    places = mixed(values[first]) % np.uint64(BITS)
    flips = np.bincount(places.astype(np.int64), minlength=BITS) & 1
    return int(first.sum()), np.packbits(flips.astype(np.uint8)).tobytes()


def may_be_near(xor_bits: np.ndarray, samples: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets can reach ``similarity``: by set bits of the sketches' XOR, and the sums of their samples and sizes."""
    share = np.minimum(2 * xor_bits / BITS, 0.999)
    common = (samples + BITS / 2 * np.log1p(-share)) / 2
    union = BINS * -np.expm1(-sizes / (1 + similarity) / BINS)
    return common >= (similarity - SLACK) * union


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share, exactly, by products of incidence matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values) + 1, bool)
    fresh[1:-1] = values[1:] != values[:-1]
    shared = ~(fresh[:-1] & fresh[1:])
    owner, column = owner[shared], np.cumsum(fresh[:-1][shared]) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 2048 + 1, 2048))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        part = np.zeros((len(sets), int(column[b - 1]) - 2048 * k + 1), np.float32)
        part[owner[a:b], column[a:b] - 2048 * k] = 1
        common += part @ part.T
    return common.astype(np.int64)
