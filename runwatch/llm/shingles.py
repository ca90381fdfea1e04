"""Word shingling and fixed-length MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from runwatch.llm.arrays import distinct, lengths_to_offsets, scramble
from runwatch.llm.words import WordChars, Words, hash_ngrams

NUM_MINHASHES = 128

_HASH_MULTIPLIERS = scramble(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


def shingle_sets(texts: list[str], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit fingerprints of each text's ``shingle_size``-word shingles.

    Tokenization splits on ASCII whitespace and is case-insensitive. A text with fewer words, including
    an empty text, produces a single shingle containing all of its words.
    """
    words = Words(texts, WordChars.NON_SPACE)
    fingerprints = words.fingerprints()
    shingles = hash_ngrams(fingerprints, shingle_size)
    return [
        (
            distinct(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else hash_ngrams(fingerprints[start:end], end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature per set. Each position matches with probability equal to the Jaccard similarity."""
    hashes = scramble(np.concatenate(sets)).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    return np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
