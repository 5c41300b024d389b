"""Shingle sets, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH bands for a single text."""

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_BINS = 256

# Maximum probability that two sets exactly at the similarity threshold share no band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# This many hashes usually fill every bin, so rounds are processed in batches of about this many hashes.
_HASHES_PER_STEP = 7 * NUM_BINS
# A value holds the round number in its high bits and a hash in the rest, so earlier rounds always compare lower.
_ROUND_BITS = 9
_EMPTY_BIN = np.iinfo(np.uint64).max


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


_ROUNDS = np.arange(2 * NUM_BINS, dtype=np.uint64)
_SEEDS = _mix64(_ROUNDS + 1)
_ROUND_OFFSETS = _ROUNDS << (64 - _ROUND_BITS)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingles = _mix64(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def fast_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute a sketch of ``NUM_BINS`` values for a non-empty set.

    Two sets agree on each value with probability equal to their Jaccard similarity. In each of the first ``NUM_BINS``
    rounds, every element is hashed to a random bin, which keeps its minimum value. Each later round hashes all elements
    to one fixed bin, so no bin stays empty. Hashing stops once all bins are filled, which takes one round for a long
    text. The fraction of matching bins obeys the same Chernoff bounds as independent MinHash values.
    """
    sketch = np.full(NUM_BINS, _EMPTY_BIN, np.uint64)
    rounds_per_step = -(-_HASHES_PER_STEP // len(shingles))
    for first_round in range(0, NUM_BINS, rounds_per_step):
        bins, values = _hash_to_bins(
            shingles,
            np.arange(first_round, min(first_round + rounds_per_step, NUM_BINS)),
        )
        np.minimum.at(sketch, bins.ravel(), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY_BIN)
    sketch[empty_bins] = _hash_to_bins(shingles, NUM_BINS + empty_bins)[1].min(axis=1)
    return sketch


def _hash_to_bins(
    shingles: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = _mix64(shingles ^ _SEEDS[rounds, None])
    return (hashes & (NUM_BINS - 1)).view(np.int64), _ROUND_OFFSETS[rounds, None] | (
        hashes >> _ROUND_BITS
    )


def bins_per_band(similarity: float) -> int:
    """Return the largest band size that keeps the false negative rate within the limit at this similarity."""
    band_sizes = range(1, NUM_BINS + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - similarity**n) ** (NUM_BINS // n) <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_lsh_buckets(shingles: np.ndarray, band_size: int) -> np.ndarray:
    """Return one bucket key per band of the set's sketch, plus one exact-match key. An empty set has no keys."""
    if not len(shingles):
        return np.empty(0, np.int64)
    bands = _mix64(fast_sketch(shingles) ^ _SEEDS[:NUM_BINS])[
        : NUM_BINS - NUM_BINS % band_size
    ].reshape(-1, band_size)
    return np.append(bands.sum(axis=1), _mix64(shingles).sum()).view(np.int64)
