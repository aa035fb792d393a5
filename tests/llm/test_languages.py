"""Test language identification on synthetic languages, each built from a few syllables."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from feedlens.llm.arrays import sizes_to_offsets
from feedlens.llm.languages import fit_languages, identify_languages, viterbi
from feedlens.operators.frames import create_literal_df
from tests.llm.corpora import add_conflicting_columns, documents
from tests.support import collect_sorted_rows, collect_single_row

SYLLABLES = {
    "north": "th ing wh er st ough".split(),
    "south": "ción que la os ña do".split(),
    "east": "ов ни ка про ст ый".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = ["north"] * 60 + ["south"] * 20 + ["east"] * 5
    rows = [
        (doc_id, generate_text(lang, 30, doc_id + 1), lang)
        for doc_id, lang in enumerate(labels)
    ]
    rows += [(-1, None, "void"), (-2, "unlabelled", None), (None, "", "north"), rows[0]]
    return fit_languages(
        add_conflicting_columns(create_literal_df(spark, rows, LABELLED_SCHEMA)),
        docs_per_language=25,
    )


def test_viterbi_finds_optimal_path():
    def score_path(path, scores) -> float:
        return scores[range(len(path)), path].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    offsets = sizes_to_offsets(np.array([3, 7, 0, 1, 6, 7]))
    scores = np.random.default_rng(1).integers(-4, 1, (offsets[-1], 3)).astype(float)
    states = viterbi(scores, offsets, 1.5)
    for start, end in pairwise(np.unique(offsets)):
        segment_scores, paths = scores[start:end], product(range(3), repeat=end - start)
        assert score_path(states[start:end], segment_scores) == max(
            score_path(path, segment_scores) for path in paths
        )


def test_detects_spans_in_mixed_language_text(spark, model):
    text_with_loanword = f"{generate_text('north', 20)} {generate_text('south', 1)} {generate_text('north', 20, 99)}"
    parts = [
        (text_with_loanword, "north"),
        (generate_text("south", 8).upper(), "south"),
        ("ков", "east"),
    ]
    parts += [("\N{GREEK SMALL LETTER OMEGA}", "und")]
    text = "\U0001f30d 12. " + " -- ".join(part for part, _ in parts)
    row = collect_single_row(identify_languages(documents(spark, {1: text}), model))
    assert [
        (text[span["start"] : span["end"]], span["lang"]) for span in row["spans"]
    ] == parts
    letter_fraction = sum(map(str.isalpha, text_with_loanword)) / sum(
        map(str.isalpha, text)
    )
    assert (row["lang_pred"], row["score"]) == ("north", pytest.approx(letter_fraction))


def test_handles_edge_case_texts(spark, model):
    long_text = f"{generate_text('north', 5000)} {generate_text('south', 25_000)}"
    texts = {
        1: None,
        2: "",
        3: "12 + 3 \U0001f30d\xa0…",
        4: "中文",
        5: long_text,
        6: "про",
    }
    result_df = identify_languages(
        documents(spark, texts, (6, "про"), (None, None)), model
    )
    assert model.languages == list(SYLLABLES)
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in (None, 1, 2, 3)),
        (4, "north", 0),
        (5, "south", pytest.approx(5 / 6, abs=0.02)),
        *[(6, "east", 1)] * 2,
    ]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(documents(spark, {}), model).isEmpty()
    empty_model = fit_languages(create_literal_df(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(documents(spark, {1: "words"}), empty_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0)]
