"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    combined,
    in_chunks,
    mixed,
    concat_ranges,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    table = bytes(_SPACE if code in separators else code for code in range(256))
    return table.lower() if fold_case else table


# Normalization tables for ``bytes.translate``. Case folding applies to ASCII letters only.
CASE_SENSITIVE = _build_translation_table(_WHITE_SPACE, fold_case=False)
CASE_FOLDED = _build_translation_table(_WHITE_SPACE, fold_case=True)
ALPHANUMERIC = _build_translation_table(_ASCII_NON_ALPHANUMERIC, fold_case=True)


@dataclass(frozen=True)
class Words:
    """Words as ranges of UTF-8 bytes. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Normalize texts and split them into words. Null texts are treated as empty."""
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
        raw_bytes = (
            prefixed.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
        )
        # Pad the buffer so an eight-byte read from the start of any word stays in bounds.
        data = np.frombuffer(
            raw_bytes.translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, offsets[:-1] + 1, starts, ends, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        @in_chunks
        def hash_words(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            lengths = ends - starts
            unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
            hashes = combined(mixed(blocks[starts] << unused_bits), lengths)

            long_words = np.flatnonzero(lengths > 8)
            num_tail_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, num_tail_blocks)
            block_idx = concat_ranges(1, num_tail_blocks)
            tail_blocks = blocks[
                np.minimum(starts[word_idx] + 8 * block_idx, ends[word_idx] - 8)
            ]
            tail_hashes = np.add.reduceat(
                combined(mixed(tail_blocks), block_idx),
                sizes_to_offsets(num_tail_blocks)[:-1],
            )
            hashes[long_words] = combined(hashes[long_words], tail_hashes)
            return hashes

        return hash_words(self.starts, self.ends)

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.BinaryArray:
        """Join each text's words with single spaces, optionally filtering by ``keep_mask``."""
        word_idx = (
            np.arange(len(self.starts))
            if keep_mask is None
            else np.flatnonzero(keep_mask)
        )
        offsets = np.searchsorted(word_idx, self.bounds)
        starts = self.starts[word_idx]
        ends = self.ends[word_idx] + 1
        ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        run_lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0)
        byte_mask = np.repeat(np.tile([False, True], len(word_idx)), run_lengths)
        return to_binary_array(
            self.data[: len(byte_mask)][byte_mask],
            sizes_to_offsets(ends - starts)[offsets],
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges (``last`` inclusive) to code point offsets within their texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        byte_offsets = (
            self.text_starts[self.texts_of(first)],
            self.starts[first],
            self.ends[last],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        return start - text_start, end - text_start


def window_hashes(
    word_hashes: np.ndarray, window_starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the window of ``length`` words beginning at each index in ``window_starts``."""

    @in_chunks
    def hash_windows(starts: np.ndarray) -> np.ndarray:
        hashes = word_hashes[starts]
        for step in range(1, length):
            hashes ^= hashes >> 29
            hashes *= GOLDEN_RATIO_64
            hashes += word_hashes[step:][starts]
        return mixed(hashes)

    return hash_windows(window_starts)
