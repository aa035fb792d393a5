"""The benchmark items here are made up for the tests."""

import random

import pytest

from feedlens.llm.decontamination import find_contamination
from feedlens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns, documents, generate_words
from tests.support import collect_sorted_rows, collect_single_row

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("bytes_per_automaton", [1 << 20, 200])
def test_contamination_matches_brute_force(spark, bytes_per_automaton):
    rng = random.Random(1)
    question = generate_words(1, 25)
    items = [
        *[(10, " ".join(question))] * 2,
        (9, " ".join(question[5:17])),
        (9, "Short one?"),
        (3, "a " * 12),
        (None, "nameless item"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        *(
            ", ".join([*generate_words(n, 4), *question[n : n + rng.randint(8, 15)]])
            for n in range(2, 20)
        ),
        " ".join([*generate_words(30, 80_000), *question, "x", *question[:10]]),
        *(
            " ".join(question).upper(),
            "SHORT\n\n_one",
            "ashort one",
            "short ones",
            "short",
        ),
        *("one", "a " * 9, "a " * 30, "a nameless item", None, "", "..."),
    ]
    texts = dict(enumerate(texts))
    benchmark = add_conflicting_columns(create_literal_df(spark, items, ITEMS_SCHEMA))
    docs = documents(spark, texts, (0, texts[0]), (None, None))
    result = find_contamination(
        docs, benchmark, bytes_per_automaton=bytes_per_automaton
    )
    expected = [(*row, row[2] > 0) for row in brute_force.contamination(texts, items)]
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (None, 0, 0, [], False),
        expected[0],
        *expected,
    ]


def test_question_and_answer_spans_index_original_text(spark):
    text = "\U0001f30d Éh... WHO   built the mill? They say: Old Orvane!"
    item = ("q1", "Who built the mill?", "old Orvane")
    benchmark = create_literal_df(
        spark, [item], "item_id string, question string, answer string"
    )
    docs = documents(spark, {1: text})
    result = find_contamination(docs, benchmark, fields=["question", "answer"])
    passages = [
        text[span["start"] : span["end"]]
        for span in collect_single_row(result)["spans"]
    ]
    assert passages == ["WHO   built the mill", "Old Orvane"]


def test_handles_empty_inputs(spark):
    no_items, one_item = (
        create_literal_df(spark, rows, ITEMS_SCHEMA) for rows in ([], [(1, "a b")])
    )
    assert find_contamination(documents(spark, {}), one_item).isEmpty()
    result = find_contamination(
        documents(spark, {1: "a b"}), no_items, keep=["text", "spans"]
    )
    assert collect_sorted_rows(result, "text", "spans", "n_words", "contaminated") == [
        ("a b", [], 2, False)
    ]
