"""Case-insensitive tokenization of a batch of texts into arrays of word offsets and fingerprints."""

from __future__ import annotations

from enum import Enum
from functools import cache, lru_cache

import numpy as np

from runwatch.llm.arrays import lengths_to_offsets, scramble, find_true_runs

_CODE_POINTS = 0x110000
_BASE = 0x9E3779B97F4A7C15


class WordChars(Enum):
    """The character class that makes up words. All other characters are separators."""

    LETTERS = "letters"
    LETTERS_AND_DIGITS = "letters and digits"
    NON_SPACE = "all but ASCII white space"


def fold(texts: list[str], chars: WordChars) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one array of case-folded character codes, along with each text's offset.

    Upper and lower case share the same positive code. Separators map to 0, and one is appended to each text.
    """
    joined = "\n".join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    return _build_char_codes(chars).take(code_points), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


class Words:
    """The words of ``texts`` in order. Text ``i`` covers word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, texts: list[str], chars: WordChars = WordChars.LETTERS_AND_DIGITS
    ):
        codes, self.origins = fold(texts, chars)
        self.starts, self.ends = find_true_runs(codes > 0)
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        powers, self._inverse_powers = _compute_base_powers(
            max(len(codes).bit_length(), 20)
        )
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        return self.fingerprints_of(self.starts, self.ends)

    def fingerprints_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return deterministic 64-bit hashes of arbitrary substrings, such as word prefixes."""
        return scramble(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def hash_ngrams(fingerprints: np.ndarray, n: int) -> np.ndarray:
    """Return a fingerprint for each word n-gram."""
    ngram_count = max(len(fingerprints) - n + 1, 0)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(n):
        hashes = hashes * np.uint64(_BASE) + fingerprints[offset : offset + ngram_count]
    return hashes


@cache
def _build_char_codes(chars: WordChars) -> np.ndarray:
    code_points = np.arange(_CODE_POINTS, dtype="<u4")
    characters = code_points.view("<U1")
    if chars is WordChars.NON_SPACE:
        is_word_char = ~np.isin(code_points, list(b" \t\n\v\f\r"))
    else:
        is_word_char = (
            np.strings.isalpha if chars is WordChars.LETTERS else np.strings.isalnum
        )(characters)
    lowercase_points = code_points.copy()
    uppercase_points = np.flatnonzero(np.strings.istitle(characters))
    lowercase_points[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return np.where(is_word_char, lowercase_points + 1, 0).astype(np.uint32)


@lru_cache(maxsize=1)
def _compute_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base and its modular inverse, for position-independent substring hashes."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
