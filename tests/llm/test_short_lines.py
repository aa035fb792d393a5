"""Test short-line matching. All lines are synthetic, and some are deliberately corrupted."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.lines import (
    _bucket_links,
    _LineMatcher,
    edit_distance,
    remove_repeated_lines,
)
from feedlens.llm.short_lines import BigramSketches, iter_candidate_pairs
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

FOUR_FIFTHS = Fraction(4, 5)


def generate_line(seed: int, length: int) -> str:
    syllables = "th,he,in,er,an,re,on,at,en,nd,ti,es,or,ing, , , the , of ".split(",")
    return "".join(random.Random(seed).choices(syllables, k=length))[:length]


def corrupt_line(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(len(line) // 3 + 2)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "本"])
            + line[pos + rng.randrange(2) :]
        )
    return line or "x"


@pytest.mark.parametrize("similarity", [Fraction(1, 2), FOUR_FIFTHS, Fraction(1)])
def test_candidates_include_all_similar_pairs_within_bucket(similarity):
    rng = random.Random(1)
    buckets = [
        sorted(
            (corrupt_line(generate_line(n % 3, length), rng) for n in range(size)),
            key=len,
        )
        for length, size in [(2, 9), (9, 1), (30, 80), (64, 110), (125, 50)]
    ]
    lines = sum(buckets, [])
    offsets = np.cumsum([0, *map(len, buckets)])
    all_pairs = {
        pair
        for indices in map(range, offsets, offsets[1:])
        for pair in combinations(indices, 2)
    }
    max_edits = [(1 - similarity) * len(line) for line in lines]
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if edit_distance(lines[a], lines[b]) <= max_edits[b]
    }
    candidate_pairs = {
        (a, b)
        for b, a in iter_candidate_pairs(
            lines, offsets, similarity, np.arange(len(lines))
        )
    }
    assert similar_pairs and similar_pairs <= candidate_pairs <= all_pairs
    matcher = _LineMatcher(similarity, [line.encode() for line in lines])
    candidate_masks = [
        matcher.plausible(i, np.arange(len(lines))) for i in range(len(lines))
    ]
    assert all(
        candidate_masks[a][b] and candidate_masks[b][a] for a, b in similar_pairs
    )


def test_unrelated_lines_in_same_bucket_are_pruned_before_comparison():
    lines = sorted(
        (generate_line(seed, 60 + seed % 10) for seed in range(1000)), key=len
    )
    assert (
        len(
            list(
                iter_candidate_pairs(
                    lines, np.array([0, 1000]), FOUR_FIFTHS, np.arange(1000)
                )
            )
        )
        < 10
    )
    matcher = _LineMatcher(FOUR_FIFTHS, [line.encode() for line in lines])
    assert matcher.plausible(0, np.arange(1, 1000)).mean() < 0.5


def test_near_duplicates_need_about_one_comparison_each():
    lines = [f"page {n} of the mill archive" for n in range(1000, 3000)]
    labels = np.arange(2000)
    num_comparisons = 0
    for left, right in iter_candidate_pairs(
        lines, np.array([0, 2000]), FOUR_FIFTHS, labels
    ):
        labels[labels == labels[left]] = labels[right]
        num_comparisons += 1
    assert num_comparisons == 1999


def test_outliers_among_near_duplicates_do_not_trigger_all_pairs_comparison(
    monkeypatch,
):
    near_duplicates = [f"page {n} of the mill archive" for n in range(1000, 5000)]
    lines = [
        line if n % 50 else generate_line(n, len(line))
        for n, line in enumerate(near_duplicates)
    ]
    labels = np.arange(4000)
    pair_counts = []
    original_least_edits = BigramSketches.least_edits

    def least_edits_spy(sketches, left_indices, right_indices):
        pair_counts.append(len(left_indices) * len(right_indices))
        return original_least_edits(sketches, left_indices, right_indices)

    monkeypatch.setattr(BigramSketches, "least_edits", least_edits_spy)
    for left, right in iter_candidate_pairs(
        lines, np.array([0, 4000]), FOUR_FIFTHS, labels
    ):
        labels[labels == labels[left]] = labels[right]
    assert len(set(labels)) == 1 + 80
    assert sum(pair_counts) < 2 * 80 * 4000


def test_finds_all_matches_in_large_buckets_and_across_line_lengths(spark):
    texts = {n: f"Page {n} of the mill archive" for n in range(100, 900)}
    for doc_id, length in enumerate([128, 129, 160]):
        line = "".join(
            map(chr, random.Random(length).choices(range(0x4E00, 0x5600), k=length))
        )
        texts[doc_id] = f"{line}\n{line[: length - length // 5]}"
    deduped_df = remove_repeated_lines(documents(spark, texts), block_items=8)
    assert collect_sorted_rows(deduped_df.filter("text != ''"), "doc_id", "text") == [
        (doc_id, texts[doc_id].split("\n")[0]) for doc_id in (0, 1, 2, 100)
    ]


def test_finds_all_matches_in_buckets_spanning_batches(monkeypatch):
    monkeypatch.setattr("feedlens.llm.lines._BUCKET_BYTES", 300)
    nodes = np.arange(150)
    lines = [
        generate_line(n // 3, 50) + "x" * (n % 3) if n % 3 else "lone"
        for n in range(150)
    ]
    input_table = pa.table(
        [nodes // 3, nodes, pa.array(lines, pa.binary())], ["key", "node", "short"]
    )
    edges = pa.Table.from_batches(_bucket_links(FOUR_FIFTHS, input_table.to_batches(7)))
    assert sorted(zip(*edges.to_pydict().values())) == [
        (n, n + 1) for n in range(1, 150, 3)
    ]
