"""Prune candidate pairs of short lines using vectorized lower bounds on their edit distance.

Short lines often share a fingerprint block by chance. These bounds never prune a similar pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedlens.llm.arrays import (
    sizes_to_offsets,
    combined,
    in_chunks,
    mixed,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

NEIGHBOURS = 32
_HEAD, _ALPHABET, _COLUMNS_PER_CHECK = 64, 32, 8
_SKETCH_BITS = 512
_PAIRS_PER_STEP = 1 << 13
_LINES_PER_STEP, _LINES_PER_STRIP = 200, 64
_POSITION_BITS = np.tile(1 << np.arange(_HEAD, dtype=np.uint64), _LINES_PER_STEP)

Pairs = tuple[np.ndarray, np.ndarray]


def allowed_edits(lengths: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the maximum edit distance from each line to a similar line of equal or shorter length."""
    numerator, denominator = similarity.as_integer_ratio()
    return lengths * (denominator - numerator) // denominator


class BigramSketches:
    """A bitset per line, with each bigram occurrence hashed to one bit."""

    def __init__(self, lines: list[str]):
        padded = f" {' '.join(lines)} ".encode("utf-32-le")
        codes = np.frombuffer(padded, "<u4").astype(np.uint64)
        line_ids = offsets_to_segment_ids(
            sizes_to_offsets(np.fromiter(map(len, lines), np.int64) + 1)
        )
        bigrams = np.sort(
            line_ids.astype(np.uint64) << 32 | mixed(codes[:-1] << 21 | codes[1:]) >> 32
        )
        occurrence_hashes = combined(
            bigrams & 0xFFFFFFFF, concat_ranges(0, np.diff(find_run_offsets(bigrams)))
        )
        bits = np.zeros((len(lines), _SKETCH_BITS), bool)
        bits[line_ids, occurrence_hashes & _SKETCH_BITS - 1] = True
        self._words = np.packbits(bits, axis=1).view(np.uint64).T.copy()
        self._sizes = np.bitwise_count(self._words).sum(axis=0, dtype=np.int16)

    def least_edits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return edit distance lower bounds for the Cartesian product of ``left`` and ``right``.

        A single edit removes at most two bigrams.
        """
        missing = np.maximum.outer(self._sizes[left], self._sizes[right])
        for word in self._words:
            missing -= np.bitwise_count(word[left, None] & word[right])
        return missing + 1 >> 1


class EncodedLines:
    """Lines with their characters mapped to a small alphabet."""

    def __init__(self, lines: list[str]):
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._bounds = sizes_to_offsets(self.lengths)
        codes = np.frombuffer("".join([*lines, " " * _HEAD]).encode("utf-32-le"), "<u4")
        self._letters = codes.astype(np.uint8) & _ALPHABET - 1
        count_dtype = np.min_scalar_type(self.lengths.max(initial=0))
        self._counts = np.empty((len(lines), _ALPHABET), count_dtype)
        for start in range(0, len(lines), _LINES_PER_STEP):
            batch = slice(start, start + _LINES_PER_STEP)
            counts = self._counts[batch].ravel()
            flat_indices = np.repeat(
                np.arange(0, len(counts), _ALPHABET), self.lengths[batch]
            )
            flat_indices += self._letters[self._bounds[start] :][: len(flat_indices)]
            counts[:] = np.bincount(flat_indices, minlength=len(counts))

    def least_edits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound per pair: each character missing from the right line costs one edit."""
        common = np.minimum(
            self._counts.take(left, axis=0), self._counts.take(right, axis=0)
        )
        return self.lengths[left] - np.einsum("ij->i", common)

    def heads(self, lines: np.ndarray) -> np.ndarray:
        """Return the encoded prefix of each given line, zero-padded to a fixed width."""
        prefixes = sliding_window_view(self._letters, _HEAD)[self._bounds[lines]]
        return prefixes * (np.arange(_HEAD) < self.lengths[lines, None])


class PrefixTables:
    """Lookup tables for line prefixes, populated lazily when a pair first needs them."""

    def __init__(self, encoded: EncodedLines):
        self._letters = encoded
        self._lengths = encoded.lengths
        self._is_filled = np.zeros(len(self._lengths), bool)
        self._columns = np.empty((_HEAD, len(self._lengths)), np.uint8)
        self._where = np.empty((len(self._lengths), _ALPHABET), np.uint64)

    def _fill(self, lines: np.ndarray) -> None:
        lines = np.flatnonzero(np.bincount(lines[~self._is_filled[lines]]))
        prefixes = self._letters.heads(lines)
        match_masks = np.zeros((len(lines), _ALPHABET), np.uint64)
        for start in range(0, len(lines), _LINES_PER_STEP):
            batch = slice(start, start + _LINES_PER_STEP)
            flat_indices = (
                _ALPHABET * np.arange(len(prefixes[batch]))[:, None] + prefixes[batch]
            ).ravel()
            np.add.at(
                match_masks[batch].ravel(),
                flat_indices,
                _POSITION_BITS[: len(flat_indices)],
            )
        self._columns[:, lines], self._where[lines], self._is_filled[lines] = (
            prefixes.T,
            match_masks,
            True,
        )

    def within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> Pairs:
        """Return the pairs that may be within ``max_edits[left]`` edits.

        Each ``right`` line must be no longer than its ``left`` line. Myers' bit-parallel algorithm
        runs on all pairs at once; ``vp``, ``vn``, ``hp`` and ``d0`` are its usual delta bit vectors.
        Values never decrease along the diagonal that ends in a pair's edit distance, so the pair is
        pruned as soon as that diagonal exceeds its limit.
        """
        self._fill(np.concatenate([left, right]))
        vp = ~np.zeros(len(left), np.uint64)
        vn = np.zeros(len(left), np.uint64)
        for end in range(_COLUMNS_PER_CHECK, _HEAD + 1, _COLUMNS_PER_CHECK):
            if not len(left):
                break
            mask_offsets = left * _ALPHABET
            for column in self._columns[end - _COLUMNS_PER_CHECK : end]:
                matches = self._where.take(mask_offsets + column.take(right))
                d0 = (((matches & vp) + vp) ^ vp) | matches | vn
                hp = (vn | ~(d0 | vp)) << 1 | 1
                vp, vn = (vp & d0) << 1 | ~(d0 | hp), hp & d0
            unused_bits = _HEAD - end - self._lengths[left] + self._lengths[right]
            shift = np.maximum(unused_bits, 0).astype(np.uint64)
            limits = max_edits[left] - end + np.bitwise_count(vn << shift)
            active = np.flatnonzero(
                (unused_bits < 0) | (np.bitwise_count(vp << shift) <= limits)
            )
            left = left[active]
            right = right[active]
            vp = vp[active]
            vn = vn[active]
        return left, right


def _iter_near_pairs(candidate_counts: np.ndarray) -> Iterator[Pairs]:
    """Pair each line with up to ``NEIGHBOURS`` preceding lines, nearest first to link duplicates."""
    for start, end in pairwise([0, 2, NEIGHBOURS]):
        counts = np.clip(candidate_counts, start, end) - start
        left = np.repeat(np.arange(len(candidate_counts)), counts)
        yield left, left - concat_ranges(start + 1, counts)


def _iter_line_batches(lines: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small batches of lines. Large clusters get their own, to skip intra-cluster pairs."""
    _, cluster_ids, sizes = np.unique(
        labels[lines], return_inverse=True, return_counts=True
    )
    cluster_ids[sizes[cluster_ids] < _LINES_PER_STRIP] = -1
    for cluster_id in np.unique(cluster_ids):
        members = lines[cluster_ids == cluster_id]
        yield from np.split(
            members, range(_LINES_PER_STRIP, len(members), _LINES_PER_STRIP)
        )


def _iter_far_pairs(
    lines: list[str],
    candidate_counts: np.ndarray,
    max_edits: np.ndarray,
    labels: np.ndarray,
) -> Iterator[Pairs]:
    """Yield a bucket's pairs that are over ``NEIGHBOURS`` lines apart and share enough bigrams.

    Already connected pairs are skipped when a whole batch belongs to one cluster.
    """
    sketches = BigramSketches(lines)
    overflow_lines = np.flatnonzero(candidate_counts > NEIGHBOURS)
    for left in _iter_line_batches(overflow_lines, labels):
        right = np.arange((left - candidate_counts[left]).min(), left[-1] - NEIGHBOURS)
        if (labels[left] == labels[left[0]]).all():
            right = right[labels[right] != labels[left[0]]]
        rows, columns = np.nonzero(
            sketches.least_edits(left, right) <= max_edits[left, None]
        )
        is_far = left[rows] - right[columns] > NEIGHBOURS
        yield left[rows[is_far]], right[columns[is_far]]


def iter_candidate_pairs(
    lines: list[str],
    bucket_offsets: np.ndarray,
    similarity: Fraction,
    labels: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield the pairs within each bucket that no lower bound prunes.

    Each bucket must be sorted by line length. Pairs with equal ``labels`` are skipped, and the
    caller may merge labels during iteration.
    """
    encoded = EncodedLines(lines)
    lengths = encoded.lengths
    prefix_tables = PrefixTables(encoded)
    max_edits = allowed_edits(lengths, similarity)
    sort_keys = offsets_to_segment_ids(bucket_offsets) << 32 | lengths
    candidate_counts = np.arange(len(lines)) - np.searchsorted(
        sort_keys, sort_keys - max_edits
    )

    def filter_by_char_counts(left: np.ndarray, right: np.ndarray) -> Pairs:
        candidates = np.flatnonzero(
            in_chunks(encoded.least_edits)(left, right) <= max_edits[left]
        )
        return left[candidates], right[candidates]

    def filter_by_prefix(
        left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        split_points = range(_PAIRS_PER_STEP, len(left), _PAIRS_PER_STEP)
        for left_batch, right_batch in zip(
            np.split(left, split_points), np.split(right, split_points)
        ):
            labels_differ = labels[left_batch] != labels[right_batch]
            left_batch, right_batch = prefix_tables.within(
                left_batch[labels_differ], right_batch[labels_differ], max_edits
            )
            pairs = zip(left_batch.tolist(), right_batch.tolist())
            yield from ((a, b) for a, b in pairs if labels[a] != labels[b])

    for pairs in _iter_near_pairs(candidate_counts):
        yield from filter_by_prefix(*filter_by_char_counts(*pairs))
    pending_pairs = np.empty((2, 0), np.int64)
    for bucket in np.flatnonzero(
        np.maximum.reduceat(candidate_counts, bucket_offsets[:-1]) > NEIGHBOURS
    ):
        span = slice(*bucket_offsets[bucket : bucket + 2])
        for pairs in _iter_far_pairs(
            lines[span], candidate_counts[span], max_edits[span], labels[span]
        ):
            pending_pairs = np.hstack(
                [pending_pairs, filter_by_char_counts(*np.stack(pairs) + span.start)]
            )
            if pending_pairs.shape[1] >= _PAIRS_PER_STEP // 2:
                yield from filter_by_prefix(*pending_pairs)
                pending_pairs = pending_pairs[:, :0]
    yield from filter_by_prefix(*pending_pairs)
