"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import numpy as np

Texts = Mapping[int, str | None]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_near_duplicate_groups(
    texts: Texts, threshold: str = "0.75", shingle_size: int = 5
) -> list[tuple]:
    """Return (document id, shingle count, component id) for each document."""
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles = set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= min_similarity * (sizes[a] + sizes[b] - n)
    ]
    components = find_connected_components(texts, edges)
    return sorted((doc_id, sizes[doc_id], components[doc_id]) for doc_id in texts)


def without_repeated_passages(texts: Texts, ngram_size: int = 13) -> list[tuple]:
    """Return (document id, word count, removed word count, remaining text) for each document."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        doc_ngrams = ngrams(words, ngram_size)
        removed = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for n in range(ngram_size)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        rows.append((doc_id, len(words), len(removed), remaining_text))
        seen.update(doc_ngrams)
    return rows


def contamination(
    texts: Texts, items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return (document id, word count, matched word count, matched item ids) for each document."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        if words := split_alphanumeric_words(text):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                inverted_index[ngram] |= set() if item_id is None else {str(item_id)}
    sizes = {len(ngram) for ngram in inverted_index}
    rows = []
    for doc_id in sorted(texts):
        words = split_alphanumeric_words(texts[doc_id])
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= inverted_index[ngram]
        rows.append((doc_id, len(words), len(matched_positions), sorted(matched_ids)))
    return rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_nearest_neighbors(
    vectors: Mapping[int, list[float]], query_id: int, k: int = 10
) -> list[tuple]:
    """Return (Euclidean distance, id) for the k nearest vectors, excluding the query."""
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    differences = np.array([vectors[vec_id] for vec_id in ids]) - vectors[query_id]
    return sorted(zip(np.sqrt((differences**2).sum(axis=1)).tolist(), ids))[:k]
