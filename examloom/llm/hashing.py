"""64-bit hashing of words and word n-grams."""

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def normalize_text(text: str) -> bytes:
    """Lowercase and UTF-8 encode text for comparison. Calling `split()` on the result yields one entry per word."""
    return text.lower().encode()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram. The result is empty if there are fewer than `n` words."""
    return reduce_sliding_windows(word_hashes, n, _combine_hashes)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by recursively combining its two halves, in log(width) passes."""
    if width == 1:
        return values
    shift = width // 2
    halves = reduce_sliding_windows(values, width - shift, combine)
    return combine(halves[:-shift], halves[shift:])


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first * _SPREAD + second
    return (combined ^ (combined >> 29)) * _SCRAMBLE
