import random
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import tokens
from feedlens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_lengths,
    pack_pieces,
)
from feedlens.llm.tokens import (
    TOKEN,
    create_encoder,
    tokenize_documents,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    generate_words,
    make_docs_with_edge_cases,
)
from tests.support import records, collect_sorted_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
_FRAGMENTS = [
    *"aZ1.,!?'- \n\t\x0b\x00\x1c\x85\xa0\u0301ΣİÉ中\U0001f30d",
    "'s",
    "<|endoftext|>",
]


@deterministic_settings
@given(st.lists(st.integers(1, 20), max_size=40))
def test_local_search_preserves_lengths_and_is_no_worse_than_best_fit(lengths):
    baseline_bins = best_fit_decreasing(lengths, 20)
    refined_bins = pack_lengths(lengths, 20)
    assert Counter(sum(refined_bins, [])) == Counter(lengths)
    assert all(0 < sum(items) <= 20 for items in refined_bins) and len(
        refined_bins
    ) <= len(baseline_bins)
    assert sum(sum(b) ** 2 for b in refined_bins) >= sum(
        sum(b) ** 2 for b in baseline_bins
    )


def test_swap_saves_one_bin_over_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert [sorted(items) for items in pack_lengths(lengths, 10)] == [[3, 3, 4]] * 2


def test_local_search_halves_gap_to_lower_bound_on_hard_input():
    rng = random.Random(1)
    lengths = [rng.randint(520, 850) for _ in range(3000)]
    lower_bound = ceil(sum(lengths) / 2048)
    baseline_bins = best_fit_decreasing(lengths, 2048)
    refined_bins = pack_lengths(lengths, 2048)
    assert len(refined_bins) - lower_bound < (len(baseline_bins) - lower_bound) / 2


@pytest.fixture(scope="module")
def word_level():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_LEVEL))
    return tokenizer, create_encoder(tokenizer.to_str())


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(_FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_word_cache_does_not_change_token_ids(word_level, texts):
    tokenizer, encoder = word_level
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_MOST_REMEMBERED_WORDS", 100)
        token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        segment.tolist() for segment in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_document_tokens_round_trip_through_packed_sequences(spark, name):
    texts = {
        doc_id: " ".join(generate_words(doc_id, doc_id % 17))
        for doc_id in range(1, 120)
    }
    texts |= {
        -1: None,
        -2: "a " * 63,
        -3: "a " * 64,
        -4: " ".join(generate_words(0, 3000)),
    }
    pieces_df = tokenize_documents(
        make_docs_with_edge_cases(spark, texts), get_tokenizer_path(name), 64, end_id=7
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df), 64, pieces_per_shard=200
    )

    actual = {}
    for sequence in records(assemble_sequences(packed_df)):
        token_ids, offset = np.frombuffer(sequence["ids"], TOKEN).tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            actual[piece["doc_id"], piece["piece"]] = token_ids[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert offset == len(token_ids) == sequence["length"] <= 64

    tokenizer, expected = Tokenizer.from_file(get_tokenizer_path(name)), {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected |= {
            (doc_id, start // 64): token_ids[start : start + 64]
            for start in range(0, len(token_ids), 64)
        }
    assert actual == expected
    assert collect_sorted_rows(packed_df, "doc_id", "start") == sorted(
        (key, 64 * n) for key, n in expected
    )


def test_packing_equal_lengths_is_independent_of_input_order(spark):
    pieces_df = spark.range(50).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 3 + 3 AS length"
    )
    ascending_df, descending_df = (
        pack_pieces(pieces_df.sort("doc_id", ascending=ascending), 10)
        for ascending in (1, 0)
    )
    assert collect_sorted_rows(ascending_df) == collect_sorted_rows(descending_df)


def test_handles_empty_input(spark):
    pieces_df = tokenize_documents(
        documents(spark, {}), get_tokenizer_path(WORD_LEVEL), 64, end_id=0
    )
    assert pack_pieces(pieces_df, 64).isEmpty()
