import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.jaccard import (
    SketchLayout,
    jaccard_join,
    near_duplicate_groups,
    build_shingle_sets,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_words,
    make_docs_with_edge_cases,
)
from tests.support import collect_sorted_rows


def make_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    base = generate_words(1, 120)
    footer = generate_words(2, 12)
    long_doc = generate_words(3, 30_000)
    texts = [
        # Near-duplicates on both sides of the threshold; a third of all rows are exact duplicates.
        *(
            replace_words(base, *rng.sample(range(120), rng.randrange(6)))
            for _ in range(60)
        ),
        *[generate_words(4, 40)] * 100,
        # A transitive chain of near-duplicates whose first and last documents share no shingles.
        *(generate_words(5, 200)[start : start + 60] for start in range(0, 120, 6)),
        # Set sizes (3, 4), (48, 64), (47, 63) and (60, 80) cover threshold ties and band boundaries.
        *(
            generate_words(n, size + 4)
            for n in (3, 48, 47, 60)
            for size in (n, -(-4 * n // 3))
        ),
        *([*generate_words(100 + n, n % 9), *footer] for n in range(40)),
        *(rng.choices("ab", k=rng.randrange(1, 14)) for _ in range(60)),
        long_doc,
        replace_words(long_doc, *range(0, 30_000, 50)),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "ONE  two",
        "one\ntwo",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    return dict(zip([2**63 - 1, *rng.sample(range(-500, 500), len(texts))], texts))


@pytest.mark.parametrize(
    "threshold, length, block_items", [("0.75", 5, 6), ("0.4", 2, 500)]
)
def test_near_duplicate_groups_match_brute_force(spark, threshold, length, block_items):
    texts = make_corpus()
    docs = make_docs_with_edge_cases(spark, texts)
    groups = near_duplicate_groups(docs, float(threshold), length, block_items)
    assert collect_sorted_rows(groups) == brute_force.find_near_duplicate_groups(
        texts, threshold, length
    )


def test_jaccard_join_matches_brute_force(spark):
    texts = make_corpus()
    shingle_sets = {}
    canonical_ids = {}
    first_id_by_text = {}
    for doc_id, text in sorted(texts.items()):
        words = brute_force.split_words(brute_force.ascii_lower(text))
        shingle_sets[doc_id] = (
            set(brute_force.ngrams(words, min(5, len(words)))) if words else set()
        )
        canonical_ids[doc_id] = (
            first_id_by_text.setdefault(text, doc_id) if words else doc_id
        )
    edges = [
        (a, b, similarity)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and (
            similarity := overlap
            / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        )
        >= 0.75
    ]
    degrees = Counter(node for edge in edges for node in edge[:2])
    members, pairs = jaccard_join(
        make_docs_with_edge_cases(spark, texts), block_items=6
    )
    assert collect_sorted_rows(members) == [
        (n, canonical_ids[n], len(shingle_sets[n]), degrees[n]) for n in shingle_sets
    ]
    assert sorted(pairs.collect()) == [
        (a, b, similarity)
        for a, b, similarity in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_sketch_difference_is_bounded_by_shingle_difference():
    rng = random.Random(2)
    base = generate_words(1, 90)
    texts = [
        " ".join(replace_words(base, *rng.sample(range(90), n % 5))) for n in range(20)
    ]
    shingles, offsets = build_shingle_sets(pa.array(texts), 5)
    keys, doc_indices = SketchLayout(Fraction(3, 4), 5).parts(shingles, offsets)
    shingle_sets = [
        set(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
    for a, b in combinations(range(20), 2):
        differing_keys = set(keys[doc_indices == a]) - set(keys[doc_indices == b])
        assert (
            bool(shingle_sets[a] ^ shingle_sets[b])
            <= len(differing_keys)
            <= len(shingle_sets[a] ^ shingle_sets[b])
        )


def test_near_duplicate_groups_handles_empty_input(spark):
    groups = near_duplicate_groups(documents(spark, {}))
    assert groups.isEmpty() and groups.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
    ]


def test_jaccard_join_handles_empty_input(spark):
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, {})))
