"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def repeated_bytes(docs: dict[int, str], min_length: int) -> dict[int, list[bool]]:
    texts = {doc_id: text.encode() for doc_id, text in docs.items()}
    counts = Counter(
        hash(t[i : i + min_length])
        for t in texts.values()
        for i in range(len(t) - min_length + 1)
    )
    masks = {}
    for doc_id, text in texts.items():
        repeat_end, masks[doc_id] = 0, []
        for i in range(len(text)):
            if (
                i + min_length <= len(text)
                and counts[hash(text[i : i + min_length])] > 1
            ):
                repeat_end = i + min_length
            masks[doc_id].append(i < repeat_end)
    return masks


def maximal_repeats(texts: list[bytes], min_length: int) -> set[frozenset]:
    """Return each maximal repeat as a set of ``(text_index, start, end)`` occurrences.

    A repeat is maximal if no single byte extends all of its occurrences to the left or right.
    """
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].append(
                    (text_index, start, end)
                )
    repeats = set()
    for occurrences in occurrences_by_substring.values():
        left_contexts = {
            texts[i][start - 1] if start else (i,) for i, start, _ in occurrences
        }
        right_contexts = {
            texts[i][end] if end < len(texts[i]) else (i,) for i, _, end in occurrences
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            repeats.add(frozenset(occurrences))
    return repeats


def get_retained_words(docs: dict[int, str], ngram_size: int) -> dict[int, list[bytes]]:
    seen, retained = set(), {}
    for doc_id, text in sorted(docs.items()):
        words, repeat_end, retained[doc_id] = text.encode().split(), 0, []
        for i, word in enumerate(words):
            ngram = tuple(words[i : i + ngram_size])
            if len(ngram) == ngram_size:
                repeat_end = i + ngram_size if ngram in seen else repeat_end
                seen.add(ngram)
            if i >= repeat_end:
                retained[doc_id].append(word)
    return retained


def shingle_sets(docs: dict[int, str]) -> dict[int, frozenset]:
    words_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in docs.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words
        )
        for doc_id, words in words_by_doc.items()
    }


def links(
    shingles: dict[int, frozenset], threshold_pct: int = 75
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    }


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_one_edit_neighbors(words) -> dict[str, set[str]]:
    """Map each word to its neighbors at edit distance 1.

    Enumerates candidate edits to handle vocabularies too large for pairwise comparison.
    """
    neighbors = defaultdict(set)
    alphabet = set("".join(words))
    for word in words:
        for i in range(len(word)):
            for candidate in (
                word[:i] + letter + word[i + 1 :] for letter in ("", *alphabet)
            ):
                if candidate != word and candidate in words:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    return neighbors


def variants(
    counts: dict[str, int], neighbors: dict[str, set[str]], min_ratio: int = 5
) -> set[tuple]:
    parents = {}
    for word, count in counts.items():
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = best if best and counts[best] >= min_ratio * count else None
    rows = set()
    for word, count in counts.items():
        root = word
        while parents[root]:
            root = parents[root]
        rows.add(
            (
                word,
                parents[word],
                root,
                count,
                len(neighbors[word]),
                counts.get(parents[word]),
            )
        )
    return rows


def rank_documents(
    docs: dict[int, str], items: dict[int, str], top_k: int
) -> list[tuple]:
    def tokenize(text: str) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower()
        )

    term_freqs = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in docs.items()
        if tokenize(text)
    }
    total_terms = sum(freqs.total() for freqs in term_freqs.values())
    length_norms = {
        doc_id: 75 + 25 * freqs.total() * len(term_freqs) // total_terms
        for doc_id, freqs in term_freqs.items()
    }
    doc_freqs = Counter(term for freqs in term_freqs.values() for term in freqs)
    rows = []
    for item_id, text in sorted(items.items()):
        scores = Counter()
        for term in tokenize(text):
            idf = math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for doc_id, freqs in term_freqs.items():
                tf = freqs[term]
                scores[doc_id] += idf * (
                    10**9 * tf // (1000 * tf + 12 * length_norms[doc_id])
                )
        top_docs = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score > 0
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_docs, 1)
        ]
    return rows
