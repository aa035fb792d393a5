import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.lines import (
    edit_distance,
    compute_ngram_simhashes,
    has_few_words,
    compute_majority_bits,
    normalise_lines,
    remove_repeated_lines,
    retyping_cost,
    compute_simhashes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_words,
    make_docs_with_edge_cases,
)
from tests.support import collect_sorted_rows


def compute_fingerprints(lines: list[str]) -> np.ndarray:
    words = normalise_lines(pa.array(lines))
    return compute_simhashes(words, words.hashes(), 12)


def get_blocking_keys(lines: list[str]) -> list[set]:
    words = normalise_lines(pa.array(lines))
    simhashes = np.hstack(
        [compute_fingerprints(lines), compute_ngram_simhashes(words.joined(), 48)]
    )
    key_counts = np.where(has_few_words(words), 60, 12)
    return [
        set(enumerate(row[:num_keys])) for row, num_keys in zip(simhashes, key_counts)
    ]


def deduplicate_lines_brute_force(
    texts: dict[int, str | None], any_pair: bool = False
) -> list[tuple]:
    lines = {
        (doc_id, line_number): " ".join(
            brute_force.split_alphanumeric_words(line.lower())
        )
        for doc_id, text in texts.items()
        for line_number, line in enumerate((text or "").split("\n"))
    }
    distinct_lines = sorted(set(lines.values()) - {""})
    blocking_keys = dict(zip(distinct_lines, get_blocking_keys(distinct_lines)))
    edges = [
        (a, b)
        for a, b in combinations(distinct_lines, 2)
        if (any_pair or blocking_keys[a] & blocking_keys[b])
        and 5 * brute_force.edit_distance(a, b) <= max(len(a), len(b))
    ]
    components = brute_force.find_connected_components(distinct_lines, edges)
    first_positions = {}
    for position in sorted(lines):
        first_positions.setdefault(components.get(lines[position], position), position)
    retained_positions = set(first_positions.values())
    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) in retained_positions
            ),
        )
        for doc_id, text in sorted(texts.items())
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("ab é", max_size=80), st.text("ab é", max_size=80))
def test_edit_distance(left, right):
    assert edit_distance(left, right) == brute_force.edit_distance(left, right)
    assert edit_distance(left, right) <= retyping_cost(left, right)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("ab é", max_size=80), st.text("ab é", min_size=9, max_size=80))
def test_bounded_edit_distance_is_exact_up_to_limit(left, right):
    distance = brute_force.edit_distance(left, right)
    assert edit_distance(left, right, distance) == distance
    assert all(
        limit < edit_distance(left, right, limit) <= distance
        for limit in range(distance)
    )


def test_majority_bits_match_brute_force():
    segment_sizes = np.array([1, 2, 3, 254, 255, 256, 1000, 4])
    hashes = (
        np.random.default_rng(1).integers(
            2**32, size=segment_sizes.sum(), dtype=np.uint32
        )
        | 1
    )
    segments = np.split(hashes, np.cumsum(segment_sizes)[:-1])
    assert compute_majority_bits(hashes, segment_sizes).tolist() == [
        [
            sum(
                1 << bit
                for bit in range(32)
                if 2 * sum(segment >> bit & 1) >= len(segment) + margin
            )
            for segment in segments
        ]
        for margin in (1, 0)
    ]


@pytest.mark.parametrize("words, least_share", [(12, 0.9), (50, 0.95), (1000, 0.99)])
def test_lines_differing_by_one_word_usually_share_blocking_key(words, least_share):
    lines = [generate_words(seed, words) for seed in range(300)]
    original_hashes = compute_fingerprints([" ".join(line) for line in lines])
    modified_hashes = compute_fingerprints(
        [" ".join(replace_words(line, 5)) for line in lines]
    )
    assert (original_hashes == modified_hashes).any(axis=1).mean() >= least_share
    assert not (original_hashes[1:] == modified_hashes[:-1]).any()
    assert np.bitwise_count(original_hashes).mean() == pytest.approx(16, abs=0.5)


@pytest.mark.parametrize("words", [2, 300])
def test_unrelated_lines_from_small_vocabulary_rarely_share_blocking_key(words):
    rng = random.Random(1)
    vocabulary = generate_words(1, 40)
    lines = [
        f"{word} {' '.join(rng.choices(vocabulary, k=words - 1))}"
        for word in generate_words(2, 200)
    ]
    simhashes = compute_fingerprints(sorted(set(lines)))
    assert np.triu((simhashes[:, None] == simhashes).any(axis=2), 1).sum() <= 2


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    common_lines = [generate_words(seed, 6 + 3 * seed) for seed in range(6)]

    def generate_line() -> str:
        words = rng.choice(
            [
                *common_lines,
                *[common_lines[3]] * 4,
                generate_words(rng.random(), 10),
                [],
                ["--"],
            ]
        )
        return " ".join(replace_words(words, *rng.sample(range(20), rng.randrange(3))))

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(5))
        for doc_id in range(30, -30, -1)
    }
    texts |= {100: None, 101: "", 102: "\n\n"}
    deduped_df = remove_repeated_lines(
        make_docs_with_edge_cases(spark, texts), block_items=8
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text"
    ) == deduplicate_lines_brute_force(texts)


def test_matching_tolerates_case_punctuation_and_small_edits_but_not_reordering(spark):
    notice = (
        "This page was last changed on Monday by the editors of the evening news desk."
    )
    reordered = " ".join(sorted(notice.split()))
    long_line_words = generate_words(1, 40_000)
    texts = {
        1: f"{notice}\n\nÜber uns\n{notice}",
        2: f"{notice.replace('Monday', 'Friday')}\r\n***\n  ÜBER, UNS!\nOwn words\n{reordered}",
        3: " ".join(long_line_words),
        4: " ".join(replace_words(long_line_words, 7, 39_000)[1:]),
    }
    deduped_df = remove_repeated_lines(documents(spark, texts), keep=["line"])
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_removed", "line"
    ) == [
        (1, f"{notice}\n\nÜber uns", 3, 1, "extra"),
        (2, f"***\nOwn words\n{reordered}", 4, 2, "extra"),
        (3, texts[3], 1, 0, "extra"),
        (4, "", 1, 1, "extra"),
    ]


def test_short_and_unspaced_lines_match_by_character_ngrams(spark):
    # The notices and the deliberately corrupted lines are synthetic test data.
    ideographs = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x5600), k=600))
    )
    pairs = [
        ("Copyright 2023 Acme", "Copyright 2024 Acme"),
        ("Login", "Logon"),
        ("Sign up today", "Signup today"),
        ("Page 3 of 12 in the mill archive", "Page 7 of 15 in the mill archive"),
        ("本页面最后修改于星期一上午", "本页面最后修改于星期五上午"),
        ("このページは月曜日に更新されました", "このページは金曜日に更新されました。"),
        (
            ideographs,
            "某".join(ideographs[start : start + 9] for start in range(0, 600, 10)),
        ),
    ]
    originals, near_duplicates = ("\n".join(lines) for lines in zip(*pairs))
    dissimilar_text = "Copyright 1987 Velmora\nLogout\n本页面还没有任何内容"
    texts = {1: originals, 2: near_duplicates, 3: dissimilar_text}
    for doc_id in range(4, 64):
        line = " ".join(generate_words(doc_id, 1 + doc_id % 7))
        start = doc_id % len(line)
        texts[doc_id] = (
            f"{line}\n{line[:start]}{'z' * (len(line) // 5)}{line[start + 1 :]}"
        )
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, texts)), "doc_id", "text"
    )
    assert actual[:3] == [(1, originals), (2, ""), (3, dissimilar_text)]
    assert actual == deduplicate_lines_brute_force(texts, any_pair=True)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "..."}])
def test_input_without_words_is_unchanged(spark, texts):
    deduped_df = remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(texts.items())
