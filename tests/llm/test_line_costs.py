"""Test that line dedup optimisations skip work without changing results. All lines are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import lines, short_lines
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words
from tests.support import collect_sorted_rows

_TEXTS = st.text("ab é本", max_size=30)


def test_short_line_text_is_shuffled_only_for_shared_blocking_keys(spark, monkeypatch):
    texts = {doc_id: " ".join(generate_words(doc_id, 5)) for doc_id in range(100)}
    texts |= {100: "copyright 2023 acme", 101: "copyright 2024 acme"}
    simhashes = lines.compute_ngram_simhashes(
        lines.normalise_lines(pa.array(texts.values())).joined(), 48
    )
    key_counts = Counter(key for row in simhashes.tolist() for key in enumerate(row))
    rows_received = spark.sparkContext.accumulator(0)
    original_bucket_links = lines._bucket_links

    def bucket_links_spy(similarity, batches):
        batches = list(batches)
        rows_received.add(sum(map(len, batches)))
        return original_bucket_links(similarity, batches)

    monkeypatch.setattr(lines, "_bucket_links", bucket_links_spy)
    deduped_df = lines.remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        (texts | {101: ""}).items()
    )
    assert (
        rows_received.value
        == sum(n for n in key_counts.values() if n > 1)
        < simhashes.size / 10
    )


def test_lines_with_dissimilar_characters_skip_edit_distance_table(monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_within = short_lines.PrefixTables.within
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60)) for _ in range(30)
    ]

    def within_spy(prefix_tables, left_indices, right_indices, max_edits):
        pair_counts.append(len(left_indices))
        return original_within(prefix_tables, left_indices, right_indices, max_edits)

    monkeypatch.setattr(short_lines.PrefixTables, "within", within_spy)
    pairs = short_lines.iter_candidate_pairs(
        texts, np.array([0, 30]), Fraction(4, 5), np.arange(30)
    )
    assert list(pairs) == []
    assert sum(pair_counts) == 0


def test_lines_differing_in_one_span_match_without_word_alignment(monkeypatch):
    monkeypatch.setattr(lines, "retyping_cost", Mock(wraps=lines.retyping_cost))
    line = " ".join(generate_words(1, 80)).encode()
    assert lines._LineMatcher(
        Fraction(4, 5), [line, line[:200] + b"x" + line[210:]]
    ).linked(0, 1)
    assert lines.retyping_cost.call_count == 0


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(_TEXTS, _TEXTS, _TEXTS, _TEXTS)
def test_edit_distance_check_is_exact_with_common_prefix_and_suffix(
    prefix, left, right, suffix
):
    left, right = prefix + left + suffix, prefix + right + suffix
    distance = brute_force.edit_distance(left, right)
    actual = [
        lines._is_within_edit_distance(left, right, max_edits)
        for max_edits in range(distance + 2)
    ]
    assert actual == [False] * distance + [True] * 2


def test_fingerprints_are_stable_and_independent_of_neighbouring_lines():
    sizes = [*range(1, 40), 255, 256, 257, 7000, 70_000]
    texts = [
        *(" ".join(generate_words(size, size)) for size in sizes),
        "1 2 " * 30,
        "本页面 é",
        "x",
    ]

    def compute_fingerprints(batch: list[str]) -> np.ndarray:
        words = lines.normalise_lines(pa.array(batch))
        word_simhashes = lines.compute_simhashes(words, words.hashes(), 12)
        return np.hstack(
            [word_simhashes, lines.compute_ngram_simhashes(words.joined(), 48)]
        )

    batch_fingerprints = compute_fingerprints(texts)
    assert np.array_equal(
        batch_fingerprints, np.vstack([compute_fingerprints([text]) for text in texts])
    )
    assert crc32(batch_fingerprints.astype("<u4").tobytes()) == 1212604314
