"""Credential detection using regex patterns and token randomness scores.

Patterns match secrets with a recognisable format. To detect the rest, two character-level Markov models
are trained on labelled samples: one on random strings and one on ordinary words and identifiers. A
token is flagged if the log-likelihood ratio strongly favours the random model.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName
from runwatch.llm.arrays import distinct, lengths_to_offsets
from runwatch.llm.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    decode_strings,
    iter_text_chunks,
)

# Maps each secret kind to (pattern, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Candidate tokens for the models. Shorter tokens cannot be scored reliably.
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

# Character sets commonly used for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Common words in variable names, class names and paths.
IDENTIFIER_WORDS = """
    abstract access account adapter add address application array async attribute authentication backup
    batch body buffer build button cache callback change check child class client column command
    component config connection content context controller count create current customer data database
    default delete description directory display document download element enable engine environment
    error event exception execute export factory field file filter find first format function get global
    group handler header helper history image import index input instance interface internal item job
    json key label layout length library limit list listener load local lock logger manager map max
    message method model module name network next node number object offset option order output package
    page parameter parse path payment policy pool process product project property provider public query
    queue read record register remove report request resource response result retry row schema search
    security server service session set size source start state status storage stream string system
    table task template test thread timeout transaction type update user utils validate value version
    view window worker write zone
""".split()

_SYMBOLS = string.ascii_letters + string.digits + "+/_-"
# Symbol 0 is reserved for start-of-token padding and out-of-alphabet characters.
_NUM_STATES = len(_SYMBOLS) + 1
_SYMBOL_OF_BYTE = np.array([_SYMBOLS.find(chr(byte)) + 1 for byte in range(256)])

# Interpolation weights for the trigram, bigram, unigram and uniform estimates.
_INTERPOLATION_WEIGHTS = (0.6, 0.3, 0.08, 0.02)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class SecretScanner:
    """Log-likelihood ratios for each character given the previous two, and the total that flags a secret."""

    log_ratios: np.ndarray
    min_log_ratio: float = 12.0

    def scan(self, text: ColumnOrName) -> Column:
        """Return an array of spans with ``kind``, ``start``, ``end`` and ``log_ratio``.

        Spans are sorted by start, then in ``SECRET_KINDS`` order. Offsets are zero-based code point
        indices, and ends are exclusive. A pattern span covers the full match, so an assignment starts at
        its keyword, but ``log_ratio`` scores only the secret. Spans from different patterns may overlap.
        A ``random`` span is omitted if it is fully contained in a pattern span.
        """
        broadcast_scanner = SparkSession.active().sparkContext.broadcast(self)

        def scan(texts: list[str]) -> Columns:
            return [broadcast_scanner.value.spans(texts)]

        return apply_text_udf(
            text,
            scan,
            "spans array<struct<kind:string,start:int,end:int,log_ratio:double>>",
        )["spans"]

    def score(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio of random versus ordinary text, in nats.

        Trigrams are deduplicated per token, since repetition, as in a line of dashes, is not evidence
        of randomness.
        """
        token_indices, trigram_ids = _encode_transitions(tokens)
        token_indices, trigram_ids = np.divmod(
            distinct(token_indices * _NUM_STATES**3 + trigram_ids), _NUM_STATES**3
        )
        return np.bincount(token_indices, self.log_ratios[trigram_ids], len(tokens))

    def spans(self, texts: list[str]) -> list[list[Span]]:
        candidates = [
            (text_index, *span)
            for text_index, text in enumerate(texts)
            for span in _find_candidates(text)
        ]
        scores = self.score([secret for *_, secret in candidates]).tolist()
        spans: list[list[Span]] = [[] for _ in texts]
        max_ends = [0] * len(texts)
        for (text_index, start, kind_index, end, _), score in zip(candidates, scores):
            if SECRET_KINDS[kind_index] != RANDOM_KIND or (
                score >= self.min_log_ratio and end > max_ends[text_index]
            ):
                spans[text_index].append((SECRET_KINDS[kind_index], start, end, score))
                max_ends[text_index] = max(max_ends[text_index], end)
        return spans


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :meth:`SecretScanner.scan` for each row, without a shuffle.

    Null or empty text has no spans. Null and duplicate IDs are passed through. Empty input gives empty
    output.
    """
    return docs.select("doc_id", scanner.scan("text").alias("spans"))


def train_scanner(samples: DataFrame) -> SecretScanner:
    """Fit both models on ``text`` and ``is_random``, ignoring rows where either is null.

    Only character trigram counts are collected to the driver, at most 300,763 per model.
    """
    labelled_samples = samples.select("text", "is_random").dropna()
    totals = (
        map_batches(labelled_samples, _count_transitions, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(2 * _NUM_STATES**3)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ordinary_log_probs, random_log_probs = map(
        _log_probabilities, counts.reshape(2, _NUM_STATES, _NUM_STATES, _NUM_STATES)
    )
    return SecretScanner(
        (random_log_probs - ordinary_log_probs).astype(np.float32).ravel()
    )


def generate_synthetic_samples(
    spark: SparkSession, num_samples: int = 100_000
) -> DataFrame:
    """Generate initial labelled training data: random keys, and identifiers in common naming styles."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sample_ids = batch["id"].to_pylist()
            generators = (_random_identifier, _random_key)
            yield [generators[n % 2](random.Random(n)) for n in sample_ids], [
                n % 2 == 1 for n in sample_ids
            ]

    return map_batches(
        spark.range(num_samples), generate, "text string, is_random boolean"
    )


def extract_corpus_samples(docs: DataFrame) -> DataFrame:
    """Extract long words and numbers as negative samples, to adapt the model to the corpus's languages."""
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_-]{12,}"), 0)
    is_ordinary = F.col("text").rlike(r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9-]+)$")
    return (
        docs.select(F.explode_outer(words).alias("text"))
        .filter(is_ordinary)
        .withColumn("is_random", F.lit(False))
    )


def _find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Return sorted (start, kind index, end, secret) tuples for all pattern matches and candidate tokens."""
    spans = [
        (match.start(), len(SECRET_PATTERNS), match.end(), match[0])
        for match in re.finditer(TOKEN_PATTERN, text)
    ]
    for kind_index, (pattern, min_length) in enumerate(SECRET_PATTERNS.values()):
        matches = (
            (*match.span(), match[pattern.groups]) for match in pattern.finditer(text)
        )
        spans += [
            (start, kind_index, end, secret)
            for start, end, secret in matches
            if len(secret) >= min_length
        ]
    return sorted(spans)


def _encode_transitions(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's token index and the ID of the trigram ending at that character."""
    padded_bytes = "".join(f"  {token}" for token in tokens).encode("ascii", "replace")
    symbols = _SYMBOL_OF_BYTE[np.frombuffer(padded_bytes, np.uint8)]
    positions = np.flatnonzero(symbols)
    token_indices = (
        np.searchsorted(
            lengths_to_offsets([len(token) + 2 for token in tokens]),
            positions,
            side="right",
        )
        - 1
    )
    return (
        token_indices,
        (symbols[positions - 2] * _NUM_STATES + symbols[positions - 1]) * _NUM_STATES
        + symbols[positions],
    )


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(2 * _NUM_STATES**3, np.int64)
    for chunk in iter_text_chunks(batches, 1 << 22):
        token_indices, trigram_ids = _encode_transitions(decode_strings(chunk["text"]))
        is_random = chunk["is_random"].to_numpy(zero_copy_only=False)
        counts += np.bincount(
            is_random[token_indices] * _NUM_STATES**3 + trigram_ids,
            minlength=len(counts),
        )
    nonzero_indices = np.flatnonzero(counts)
    yield nonzero_indices, counts[nonzero_indices]


def _log_probabilities(triples: np.ndarray) -> np.ndarray:
    """Compute interpolated n-gram log probabilities. Unseen contexts back off to the next lower order."""
    estimates = [np.full(_NUM_STATES, 1 / len(_SYMBOLS))]
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        estimates.insert(
            0, (counts + estimates[0]) / (counts.sum(axis=-1, keepdims=True) + 1)
        )
    return np.log(
        sum(
            weight * estimate
            for weight, estimate in zip(_INTERPOLATION_WEIGHTS, estimates)
        )
    )


def _random_key(chance: random.Random) -> str:
    return "".join(
        chance.choices(chance.choice(KEY_ALPHABETS), k=chance.randint(20, 64))
    )


def _random_identifier(chance: random.Random) -> str:
    words = chance.choices(IDENTIFIER_WORDS, k=chance.randint(2, 5))
    if chance.random() < 0.3:
        words.insert(
            chance.randint(0, len(words)),
            str(chance.randrange(10 ** chance.randint(1, 12))),
        )
    pascal_case = "".join(word.capitalize() for word in words)
    delimited = [separator.join(words) for separator in "_-/"]
    return chance.choice(
        [
            *delimited,
            delimited[0].upper(),
            pascal_case,
            pascal_case[0].lower() + pascal_case[1:],
        ]
    )
