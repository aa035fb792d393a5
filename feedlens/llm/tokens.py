"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from dataclasses import replace
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    factorize,
    find_sorted_indices,
    concat_ranges,
)
from feedlens.llm.corpus import Corpus, map_slices
from feedlens.llm.words import CASE_SENSITIVE, Words

TOKEN = np.dtype("<u4")

# Word-level pre-tokenizer: matches contractions, letters, a digit or symbols, and drops whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Steps whose output for a word does not depend on its context.
_WORDWISE_STEPS = (
    _WORD_SPLIT,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)
_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 200
_MOST_REMEMBERED_WORDS = 1_500_000


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizers' folder, or name it in TOKENIZER_DIR")
    return str(Path(folder, name))


def _supports_per_word_encoding(definition: str) -> bool:
    """Return whether encoding words and trailing punctuation separately preserves a text's ids."""
    config = json.loads(definition)
    steps = [
        step
        for stage, key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        if config[stage]
        for step in config[stage].get(key, [config[stage]])
    ]
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        _WORD_SPLIT in steps
        and all(step in _WORDWISE_STEPS for step in steps)
        and not any(
            char.isspace() or char in _PUNCTUATION for char in added_token_chars
        )
    )


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        texts = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _WordEncoder(_TextEncoder):
    """Caching encoder that produces the same ids but tokenizes each distinct word only once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._bounds = np.empty(0, TOKEN), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenize and cache new words, which must be sorted by hash."""
        ids, sizes = [self._ids], [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._entries = np.insert(
            self._entries, insert_idx, len(self._hashes) + np.arange(len(words))
        )
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.cumsum(np.concatenate(sizes))
        )
        self._ids = np.concatenate(ids)

    @staticmethod
    def _units(texts: pa.Array) -> Words:
        """Split texts into words, also splitting where punctuation follows an ASCII letter."""
        words = Words.of(texts, CASE_SENSITIVE)
        is_punctuation = np.logical_or.reduce(
            [words.data == code for code in _PUNCTUATION.encode()]
        )
        punctuation_idx = np.flatnonzero(is_punctuation)
        prev_chars = words.data[punctuation_idx - 1] | 0x20
        split_points = punctuation_idx[
            (ord("a") <= prev_chars) & (prev_chars <= ord("z"))
        ]
        starts, ends = (
            np.insert(edges, np.searchsorted(edges, split_points), split_points)
            for edges in (words.starts, words.ends)
        )
        offsets = np.append(np.searchsorted(starts, words.text_starts), len(starts))
        return replace(words, starts=starts, ends=ends, bounds=offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > _MOST_REMEMBERED_WORDS:
            self._forget()
        words = self._units(texts)
        hashes = words.hashes()
        unique_idx, codes = factorize(hashes)
        order = np.argsort(hashes[unique_idx])
        unique_hashes = hashes[unique_idx[order]]

        cache_misses = unique_idx[order][
            find_sorted_indices(self._hashes, unique_hashes) < 0
        ]
        data = words.data.tobytes()
        spans = zip(
            words.starts[cache_misses].tolist(), words.ends[cache_misses].tolist()
        )
        self._learn(
            hashes[cache_misses],
            [data[start:end].decode(errors="replace") for start, end in spans],
        )

        entries = np.empty(len(order), np.int64)
        entries[order] = self._entries[find_sorted_indices(self._hashes, unique_hashes)]
        starts = self._bounds[entries][codes]
        ends = self._bounds[entries + 1][codes]
        return (
            self._ids[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts)[words.bounds],
        )


def create_encoder(definition: str) -> _TextEncoder:
    """Create the fastest encoder that exactly reproduces the tokenizer's output."""
    return (_WordEncoder if _supports_per_word_encoding(definition) else _TextEncoder)(
        definition
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of at most ``max_tokens``.

    ``tokenizer_path`` points to a definition for the ``tokenizers`` library; the file is only needed
    on the driver. The result has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset within the document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers.

    Null and empty texts produce only ``end_id``, and long texts are not truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = create_encoder(
                broadcast_state.value["definition"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(
            batch["text"].fill_null("")
        )
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        chunk_counts = -(-sizes // max_tokens)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        starts = chunk_idx * max_tokens
        lengths = np.minimum(sizes[doc_idx] - starts, max_tokens)
        ids = to_binary_array(ids, sizes_to_offsets(lengths))
        return [
            batch["doc_id"].take(doc_idx),
            chunk_idx.astype(np.int32),
            starts,
            lengths,
            ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(Corpus.of(docs).texts, tokenize_batch, schema)
