"""Feature extraction for the two co-training views: text content and page metadata.

The metadata view ignores wording: it is unchanged if every character of a line is replaced.
The content view uses neither source nor language, so the two views are complementary.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Mapping
from math import log1p, sqrt
from operator import eq

import numpy as np

from apptrail.llm.hashing import mix_bits, hash_spans, hash_words

VIEWS = ("content", "metadata")
FEATURES_SCHEMA = (
    "doc_id long, has_words boolean, content array<float>, metadata array<float>"
)
# Sources and languages are hashed into this many indicator features.
CATEGORY_SLOTS = 32
# Unigrams and bigrams are hashed into this many features, bounding model size without dropping any.
WORD_SLOTS = 1 << 24

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "!?",
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION + "!?"))),
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES]
)
_NORMALISATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()


def extract_words(text: bytes) -> list[bytes]:
    """Split text into runs of letters and digits, with A to Z lowercased."""
    return text.translate(_NORMALISATION_TABLE).split()


def hash_word_features(words: list[bytes]) -> set[int]:
    """Return the hashed feature indices of all unigrams and bigrams."""
    ngram_hashes = hash_words(words)
    if len(words) > 1:
        ngram_hashes = np.concatenate([ngram_hashes, hash_spans(ngram_hashes, 2)])
    return set((mix_bits(ngram_hashes) % np.uint64(WORD_SLOTS)).tolist())


def views(
    doc_id: int, text: bytes, source: str, lang: str, cues: list[Mapping[int, float]]
) -> Iterator[tuple]:
    words = extract_words(text)
    yield doc_id, bool(words), _extract_content_features(text, words, cues), _metadata(
        text, source, lang
    )


def _extract_content_features(
    text: bytes, words: list[bytes], cues: list[Mapping[int, float]]
) -> list[float]:
    """Extract character class, repetition, word length and per-fault cue n-gram features."""
    n_words = max(1, len(words))
    feature_ids = hash_word_features(words)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line]
    ratios = [
        *(_BYTE_CLASS_MASKS @ histogram / max(1, len(text))),
        sum(map(eq, words, words[1:])) / n_words,
        (
            1 - len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2)
            if words[2:]
            else 0
        ),
        1 - len(set(lines)) / len(lines) if lines else 0,
        (lengths <= 3).sum() / n_words,
        (lengths > 20).sum() / n_words,
    ]
    features = [*ratios, *map(sqrt, ratios), log1p(lengths.sum() / n_words)]
    compression_ratio = len(zlib.compress(text, 1)) / (len(text) + 64)
    features += [
        histogram[ord(" ")] / max(1, len(text)),
        compression_ratio,
        compression_ratio * log1p(len(text)),
    ]
    for weights in cues:
        matched_weights = [
            weights[feature_id] for feature_id in feature_ids & weights.keys()
        ]
        features += [
            max(matched_weights, default=0.0),
            log1p(sum(matched_weights)),
            sqrt(len(matched_weights) / n_words),
        ]
    return features


def _metadata(text: bytes, source: str, lang: str) -> list[float]:
    """Extract source, language, document size and line layout features."""
    line_sizes = [len(line) for line in text.split(b"\n")]
    size = max(1, len(text))
    indicators = [0.0] * CATEGORY_SLOTS
    for category in (f"source {source}", f"lang {lang}"):
        indicators[zlib.crc32(category.encode()) % CATEGORY_SLOTS] = 1.0
    log_sizes = [
        log1p(n)
        for n in (size, len(line_sizes), size / len(line_sizes), max(line_sizes))
    ]
    return [*log_sizes, log_sizes[0] ** 2, *indicators]
