import random
from collections import Counter

import pytest

from feedlens.llm.corpus import Corpus
from feedlens.llm.substrings import (
    remove_repeated_passages,
    iter_repeated_windows,
    window_lengths,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_words,
    make_docs_with_edge_cases,
)
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def make_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    passage = generate_words(1, 30)
    texts = [
        *(
            [*generate_words(10 + n, n), *passage[: 5 + n], *generate_words(50 + n, 3)]
            for n in range(26)
        ),
        *[generate_words(2, 20)] * 30,
        # Both halves of these windows repeat, but the full windows rarely do.
        *(rng.choices("ab", k=40) for _ in range(20)),
        generate_words(3, 15) * 3,
        ["again"] * 40,
        ["again"] * 14,
        [*generate_words(4, 60_000), *passage],
        [word.upper() for word in passage],
    ]
    texts = [*map(" ".join, texts), "\t\n".join(passage), None, "", " ", "too short"]
    return dict(zip(rng.sample(range(-200, 200), len(texts)), texts))


def test_window_lengths_double_up_to_target():
    assert [window_lengths(n) for n in (1, 13, 50)] == [[1], [7, 13], [7, 13, 25, 50]]


@pytest.mark.parametrize(
    "min_words, measure_repeats", [(13, True), (25, False), (1, False)]
)
def test_passage_removal_matches_brute_force(spark, min_words, measure_repeats):
    texts = make_corpus()
    deduped_df = remove_repeated_passages(
        make_docs_with_edge_cases(spark, texts), min_words, measure_repeats
    )
    assert collect_sorted_rows(
        deduped_df, *RESULT_COLUMNS
    ) == brute_force.without_repeated_passages(texts, min_words)


def test_reports_removed_spans_and_longest_repeat(spark):
    texts = {1: "a b c d e f g h i", 2: "é\U0001f30d a  b\nc d x h i", 3: "x y"}
    deduped_df = remove_repeated_passages(
        documents(spark, texts), min_words=2, keep=["key", "n_words"]
    )
    assert collect_sorted_rows(
        deduped_df, *RESULT_COLUMNS, "removed_spans", "longest_repeat", "key"
    ) == [
        (1, 9, 0, texts[1], [], 4, "extra"),
        (
            2,
            8,
            6,
            "é\U0001f30d x",
            [{"start": 3, "end": 11}, {"start": 14, "end": 17}],
            4,
            "extra",
        ),
        (3, 2, 0, "x y", [], 0, "extra"),
    ]


def find_longest_repeats(texts: dict[int, str | None], length: int) -> list[tuple]:
    longest = dict.fromkeys(texts, 0)
    words = {doc_id: brute_force.split_words(text) for doc_id, text in texts.items()}
    while length <= max(map(len, words.values())):
        windows = {
            doc_id: set(brute_force.ngrams(doc_words, length))
            for doc_id, doc_words in words.items()
        }
        doc_freq = Counter(
            window for doc_windows in windows.values() for window in doc_windows
        )
        longest |= {
            doc_id: length
            for doc_id, doc_windows in windows.items()
            if any(doc_freq[w] > 1 for w in doc_windows)
        }
        length *= 2
    return sorted(longest.items())


def test_exact_duplicate_passages_are_pruned_from_later_levels(spark):
    passage = generate_words(1, 120)
    texts = {
        n: " ".join([*generate_words(10 + n, n), *passage, *generate_words(50 + n, 5)])
        for n in range(20)
    }
    levels = iter_repeated_windows(
        Corpus.of(documents(spark, texts)), [7, 13, 26, 52, 104]
    )
    assert [(length, windows.count()) for length, windows, *_ in levels] == [
        (7, 20),
        (13, 0),
    ]


@pytest.mark.parametrize("min_words", [4, 13, 25])
def test_nested_duplicates_match_brute_force_removals_and_longest_repeats(
    spark, min_words
):
    rng = random.Random(min_words)
    passage = generate_words(9, 30)
    texts = [generate_words(n, 60) for n in range(6)]
    for _ in range(40):
        first, second = rng.choices(texts, k=2)
        pos = rng.randrange(len(first))
        texts.append(
            rng.choice(
                [
                    first,
                    first[pos:],
                    replace_words(first, pos),
                    [*first[:pos], *second][:70],
                ]
            )
        )
    texts += [
        [*passage, "and", *passage],
        passage,
        passage[:27],
        *[rng.choices("ab", k=55)] * 2,
    ]
    texts += [
        generate_words(100 + n, n) for n in (7, 12, 13, 24, 25, 26, 49, 50, 51, 52)
    ] * 2
    texts = [*map(" ".join, texts), None, None, "", ""]
    texts = dict(zip(rng.sample(range(-200, 200), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        make_docs_with_edge_cases(spark, texts), min_words
    )
    rows = collect_sorted_rows(deduped_df, *RESULT_COLUMNS, "longest_repeat")
    assert [row[:-1] for row in rows] == brute_force.without_repeated_passages(
        texts, min_words
    )
    assert [(row[0], row[-1]) for row in rows] == find_longest_repeats(texts, min_words)


def test_overlapping_full_and_partial_duplicates_merge_into_one_span(spark):
    texts = {
        1: "a b c d e f g",
        2: "g h i j k l",
        3: "g h i j k l",
        4: "a b c d e f g h i j x",
    }
    deduped_df = remove_repeated_passages(documents(spark, texts), min_words=3).filter(
        "doc_id = 4"
    )
    assert collect_sorted_rows(deduped_df, "text", "removed_spans") == [
        ("x", [{"start": 0, "end": 19}])
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, {})).isEmpty()
