"""Tests for blocking false positives: long lines that share a block but are not similar.

All lines are synthetic.
"""

from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import lines
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words
from tests.support import collect_sorted_rows

_TEXTS = st.text("abc é本", max_size=12)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(_TEXTS, st.text("ax", max_size=3), st.text("ay", max_size=3)))
)
def test_pigeonhole_filter_accepts_lines_within_edit_distance(parts):
    left, right = ("".join(part[side] + part[0] for part in parts) for side in (1, 2))
    distance = brute_force.edit_distance(left, right)
    assert all(
        lines.passes_pigeonhole_filter(left, right, distance + slack)
        for slack in (0, 1, 2, 100)
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aZ ,\r\x00éİ本😀", max_size=20), min_size=1))
def test_lengths_match_normalised_lines(texts):
    words = lines.normalise_lines(pa.array(texts))
    assert lines._lengths(words).tolist() == [
        len(x.decode()) for x in words.joined().to_pylist()
    ]


def test_skips_edit_distance_for_unrelated_long_lines(monkeypatch):
    monkeypatch.setattr(lines, "edit_distance", Mock(wraps=lines.edit_distance))
    payloads = [" ".join(generate_words(seed, 80))[:400].encode() for seed in range(50)]
    matcher = lines._LineMatcher(Fraction(4, 5), payloads)
    assert not any(matcher.linked(0, i) for i in range(1, 50))
    assert lines.edit_distance.call_count == 0


def test_fetches_only_candidates_of_similar_length(spark, monkeypatch):
    def make_line(seed: int, num_repeats: int) -> str:
        """Build a line of 80 characters plus five per repeated word.

        The repeated words do not change the line's blocking keys.
        """
        words = [f"{seed}é{n:02}" for n in range(15)]
        return " ".join([f"{seed}last", *words, *words[:num_repeats]])

    pairs = [
        (make_line(seed, 0), make_line(seed, num_repeats))
        for seed, num_repeats in enumerate([4, 5, 12])
    ]
    for words in (lines.normalise_lines(pa.array(pair)) for pair in pairs):
        assert np.array_equal(*lines.compute_simhashes(words, words.hashes(), 12))
    shorter, longer = zip(*pairs)
    texts = {1: "\n".join(["", *reversed(shorter), ""]), 2: "\r\n".join(longer)}

    monkeypatch.setattr(lines, "linked_groups", Mock(wraps=lines.linked_groups))
    deduplicated = lines.remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, texts[1]),
        (2, "\r\n".join(longer[1:])),
    ]
    fetched = lines.linked_groups.call_args.args[1].collect()
    assert sorted(row.payload.decode() for row in fetched) == list(pairs[0])
