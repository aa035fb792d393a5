import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.arrays import merge_intervals
from feedlens.llm.corpus import slices
from feedlens.llm.words import ALPHANUMERIC, CASE_SENSITIVE, Words, window_hashes
from tests.llm import brute_force

_TEXTS = st.lists(
    st.none() | st.text("aaaB1 \t\n\x00,é\xa0中\U0001f30d", max_size=40), max_size=6
)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(_TEXTS)
def test_words_and_spans_match_regex_tokenizer(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], CASE_SENSITIVE)
    expected = [brute_force.split_words(text) for text in texts]
    assert words.joined().to_pylist() == [
        " ".join(doc_words).encode() for doc_words in expected
    ]
    word_indices = np.arange(len(words.starts))
    spans = zip(words.texts_of(word_indices), *words.spans(word_indices, word_indices))
    assert [texts[text_index][start:end] for text_index, start, end in spans] == sum(
        expected, []
    )


@deterministic_settings
@given(_TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC).hashes().tolist()
    words = [
        word for text in texts for word in brute_force.split_alphanumeric_words(text)
    ]
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)] + [
        "x",
        "x\0",
        "x\0\0",
    ]
    assert len(set(Words.of(pa.array(words), CASE_SENSITIVE).hashes())) == len(words)


def test_merges_overlapping_intervals():
    starts, ends = merge_intervals(np.array([9, 0, 2, 5]), np.array([10, 5, 3, 7]))
    assert list(zip(starts, ends)) == [(0, 5), (5, 7), (9, 10)]


def test_batch_slicing_preserves_all_rows():
    texts = ["x" * 30] * 10 + [None, "y" * 1000, ""]
    chunks = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch([texts], ["text"])], 100)
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 3


def test_hashes_are_independent_of_chunk_boundaries():
    phrase = "one extraordinarily long-winded phrase, said once more "
    short_hashes, long_hashes = (
        Words.of(pa.array([phrase * n]), CASE_SENSITIVE).hashes() for n in (2, 10_000)
    )
    assert (long_hashes.reshape(-1, 7) == short_hashes[:7]).all()
    windows = window_hashes(long_hashes, np.arange(len(long_hashes) - 7), 5)
    assert (
        windows.reshape(-1, 7) == window_hashes(short_hashes, np.arange(7), 5)
    ).all()
