"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

A document's shingles are hash-partitioned into parts, and its sketch stores the XOR of the hashes
in each part. Common shingles cancel, so the number of differing parts is at most the size of the
sets' symmetric difference. The threshold bounds that difference by some ``k``, and by the
pigeonhole principle similar documents agree on at least one of any ``k + 1`` parts. Each band of
set sizes has its own sketch layout.

1. Count each document's unique parts and prune it if there are more than ``k``. This prunes most.
2. Join the rest on their ``k + 1`` rarest parts, so boilerplate doesn't generate candidates.
3. Filter candidate pairs by the Hamming distance of one-bit parity sketches, then verify them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    nvl,
    octet_length,
    row_number,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from feedlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    combined,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from feedlens.llm.corpus import (
    Corpus,
    ScratchTable,
    annotate,
    checkpoint_and_release_shuffles,
)
from feedlens.llm.linking import BLOCK_ITEMS, linked_groups, linked_pairs
from feedlens.llm.sharing import Occurrences, SharedOccurrences, find_shared_keys
from feedlens.llm.words import CASE_FOLDED, Words, window_hashes
from feedlens.operators.joins import salted_join

# Allocate more than the required k + 1 parts, so that empty and frequent ones can be skipped.
_PARTS_PER_DIFFERENCE, _SPARE_PARTS = 1.75, 32
_TEXT_BYTES_PER_PART = 8
_SKETCH_BITS_PER_SHINGLE = 8


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words.of(texts, CASE_FOLDED)
    hashes, counts = words.hashes(), words.counts
    sizes = np.where(counts >= length, counts - length + 1, counts > 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    lengths = np.repeat(np.minimum(counts, length), sizes)
    shingles = np.empty(len(starts), np.uint64)
    offsets = sizes_to_offsets(sizes)
    for shingle_length in np.unique(np.minimum(counts, length)):
        mask = lengths == shingle_length
        shingles[mask] = window_hashes(hashes, starts[mask], shingle_length)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class SketchLayout:
    """Parity sketch layout. Band ``b`` covers pairs whose larger set has up to ``2**b`` items."""

    threshold: Fraction
    shingle_words: int

    def most_different(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets of this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def memberships(
        self, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band and maximum symmetric difference of each band membership."""
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        min_bands, max_bands = (
            np.frexp(size - 1)[1] for size in (sizes, max_match_sizes)
        )
        counts = np.where(sizes > 0, max_bands - min_bands + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), counts)
        bands = concat_ranges(min_bands, counts)
        match_sizes = np.minimum(max_match_sizes[set_ids], 1 << bands)
        return set_ids, bands, self.most_different(sizes[set_ids] + match_sizes)

    def parts(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the join key and band membership index of each non-empty part."""
        sizes = np.diff(offsets)
        set_ids, bands, _ = self.memberships(sizes)
        widths = _PARTS_PER_DIFFERENCE * self.most_different(2 << bands) + _SPARE_PARTS
        members = np.repeat(np.arange(len(set_ids)), sizes[set_ids])
        hashes = shingles[concat_ranges(offsets[set_ids], sizes[set_ids])]
        starts = find_run_offsets(
            (hashes >> 32) * widths.astype(np.uint64)[members] >> 32, members
        )[:-1]
        members = members[starts]
        return (
            combined(np.bitwise_xor.reduceat(hashes, starts), bands[members]),
            members,
        )

    def occurrences(self, batch: pa.RecordBatch) -> Occurrences:
        shingles, offsets = build_shingle_sets(batch["text"], self.shingle_words)
        set_ids, bands, _ = self.memberships(np.diff(offsets))
        keys, members = self.parts(shingles, offsets)
        return keys, set_ids[members], bands[members]

    def screen(self, texts: pa.Array, shared_parts: pa.Array) -> list:
        """Return each text's set size, plus the shingle set and shared parts of each candidate.

        ``needed`` is the number of shared parts required to reach ``k + 1``. Two sketches with at
        most ``k`` non-empty parts may agree only on empty ones, so these rare cases also use their
        band number as a join key.
        """
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        set_ids, bands, max_diffs = self.memberships(sizes)
        n_nonempty = np.bincount(
            self.parts(shingles, offsets)[1], minlength=len(set_ids)
        )
        keys, key_set_ids, key_bands, _ = SharedOccurrences.of(shared_parts)
        members = np.searchsorted(set_ids << 8 | bands, key_set_ids << 8 | key_bands)
        needed = (
            max_diffs + 1 - (n_nonempty - np.bincount(members, minlength=len(set_ids)))
        )

        is_join_key = needed[members] > 0
        sparse = np.flatnonzero(n_nonempty <= max_diffs)
        keys = np.concatenate([keys[is_join_key].astype(np.int64), bands[sparse]])
        members = np.concatenate([members[is_join_key], sparse])
        order = np.argsort(members, kind="stable")
        keys, members = keys[order], members[order]
        parts = pa.StructArray.from_arrays(
            [keys, bands[members], needed[members]], ["key", "band", "needed"]
        )
        is_candidate = np.isin(np.arange(len(sizes)), set_ids[needed > 0])
        return [
            sizes,
            to_binary_array(
                shingles[np.repeat(is_candidate, sizes)],
                sizes_to_offsets(sizes * is_candidate),
            ),
            to_list_array(
                parts, np.searchsorted(set_ids[members], np.arange(len(offsets)))
            ),
        ]


class _SetMatcher:
    def __init__(self, layout: SketchLayout, payloads: list[bytes]):
        self._most_different = layout.most_different
        self._sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        n_bits = 64 * (1 + int(self._sizes.mean()) * _SKETCH_BITS_PER_SHINGLE // 64)
        counts = (
            np.bincount((s % n_bits).astype(np.int64), minlength=n_bits)
            for s in self._sets
        )
        self._sketches = np.stack(
            [np.packbits(count & 1 > 0).view(np.uint64) for count in counts]
        )

    def plausible(self, item: int, others: np.ndarray) -> np.ndarray:
        hamming = np.bitwise_count(self._sketches[others] ^ self._sketches[item]).sum(
            axis=1
        )
        return hamming <= self._most_different(self._sizes[others] + self._sizes[item])

    def _different(self, item: int, other: int) -> int:
        return len(np.setxor1d(self._sets[item], self._sets[other], assume_unique=True))

    def linked(self, item: int, other: int) -> bool:
        total_size = self._sizes[item] + self._sizes[other]
        return self._different(item, other) <= self._most_different(total_size)

    def similarity(self, item: int, other: int) -> float:
        total_size = self._sizes[item] + self._sizes[other]
        diff_size = self._different(item, other)
        return (total_size - diff_size) / (total_size + diff_size)


def _find_exact_duplicates(corpus: Corpus) -> DataFrame:
    """Map each ``doc_id`` to its byte ``size`` and ``original``, the lowest id with its text."""
    digest = unhex(sha2(nvl("text", lit("")), 256))
    size = octet_length("text").alias("size")
    digests = checkpoint_and_release_shuffles(
        corpus.rows.select("doc_id", digest.alias("digest"), size)
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return checkpoint_and_release_shuffles(
        salted_join(digests, originals, ["digest"]).drop("digest")
    )


def _build_candidate_groups(screened: DataFrame) -> DataFrame:
    """Group documents by their rarest parts, using each part's lowest ``doc_id`` as group id."""
    parts = screened.select("doc_id", inline("parts"))
    key_stats = parts.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("circle")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy("n", "key")
    return (
        salted_join(parts, key_stats, ["key"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter((col("rank") <= col("needed")) & (col("n") > 1))
        .select("circle", col("doc_id").alias("node"))
    )


def _link_distinct_documents(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    link_fn: Callable[..., DataFrame],
) -> tuple[DataFrame, ScratchTable, DataFrame]:
    """Return the exact-duplicate mapping, the distinct documents and their ``link_fn`` result."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words must be positive"
        )
    layout = SketchLayout(Fraction(threshold).limit_denominator(10_000), shingle_words)
    corpus = Corpus.of(docs)
    duplicate_map = _find_exact_duplicates(corpus)
    is_original = col("doc_id") == col("original")
    originals = corpus.texts.join(duplicate_map.filter(~is_original), "doc_id", "anti")

    text_bytes = duplicate_map.filter(is_original).agg(F.sum("size")).first()[0] or 0
    expected_parts = text_bytes // _TEXT_BYTES_PER_PART
    shared_parts = ScratchTable(
        find_shared_keys(originals, "doc_id", layout.occurrences, expected_parts)
    )
    screened = ScratchTable(
        annotate(
            originals.join(shared_parts.rows, "doc_id", "left"),
            ["text", "shared"],
            layout.screen,
            "n_shingles long, payload binary,"
            " parts array<struct<key: long, band: long, needed: long>>",
            ["doc_id"],
        )
    )
    shared_parts.drop()

    sets = screened.rows.select(col("doc_id").alias("node"), "payload")
    candidates = sets.filter(F.length("payload") > 0)
    matcher = partial(_SetMatcher, layout)
    return (
        duplicate_map,
        screened,
        link_fn(_build_candidate_groups(screened.rows), candidates, matcher),
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or
    equal to ``threshold``. There are no false negatives, but below about 0.6 the sketches prune few
    candidates. Words are split on ASCII whitespace, A to Z are lowercased, and shingles are
    compared by 64-bit hashes. ``block_items`` limits the documents per comparison block.

    A text shorter than a shingle is one shingle, and long texts are not truncated. A null or blank
    text has no shingles or links. Rows with a null ``doc_id`` are dropped, and rows that share one
    are deduplicated, keeping the maximum text. Other columns are ignored.
    """
    link_fn = partial(linked_groups, block_items=block_items)
    duplicate_map, screened, labels = _link_distinct_documents(
        docs, threshold, shingle_words, link_fn
    )
    min_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    groups = checkpoint_and_release_shuffles(
        screened.rows.select(col("doc_id").alias("node"), "n_shingles")
        .join(salted_join(labels, min_ids, ["label"]), "node", "left")
        .withColumnRenamed("node", "original")
    )
    screened.drop()

    component_id = when(col("n_shingles") > 0, nvl("smallest", "original"))
    return salted_join(duplicate_map, groups, ["original"]).select(
        "doc_id", "n_shingles", nvl(component_id, "doc_id").alias("component_id")
    )


class SimilarDocuments(NamedTuple):
    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_items: int = BLOCK_ITEMS,
) -> SimilarDocuments:
    """Return all links behind :func:`near_duplicate_groups`, for auditing or threshold tuning.

    Exact duplicates form a class, identified by its lowest id, and are never expanded into pairs.

    - ``members``: each ``doc_id`` with its ``class_id``, ``n_shingles`` and ``n_links``, the number
      of other documents that it is linked to, including exact duplicates;
    - ``pairs``: one row per linked pair of classes, as ``class_a`` < ``class_b``, ``similarity``.

    Distinct near duplicates are all linked to each other, so the work is quadratic in their number,
    distributed across tasks. For deduplication, the groups are sufficient and much cheaper.

    The threshold is inclusive, and long texts are not truncated. A null or blank text is a
    singleton class with no links. Rows with a null ``doc_id`` are dropped, and rows that share one
    are deduplicated, keeping the maximum text. Empty input gives empty output. Other columns are
    ignored.
    """
    link_fn = partial(linked_pairs, block_items=block_items)
    duplicate_map, screened, links = _link_distinct_documents(
        docs, threshold, shingle_words, link_fn
    )
    class_sizes = duplicate_map.groupBy("original").agg(F.count("*").alias("copies"))
    edges = (
        links.select("low", "high")
        .union(links.select("high", "low"))
        .toDF("doc_id", "original")
    )
    neighbours = salted_join(edges, class_sizes, ["original"]).groupBy("doc_id")
    classes = checkpoint_and_release_shuffles(
        screened.rows.select("doc_id", "n_shingles")
        .join(neighbours.agg(F.sum("copies").alias("partners")), "doc_id", "left")
        .withColumnRenamed("doc_id", "original")
        .join(class_sizes, "original")
    )
    screened.drop()

    has_words = col("n_shingles") > 0
    n_links = zeroifnull("partners") + col("copies") - 1
    members = salted_join(duplicate_map, classes, ["original"]).select(
        "doc_id",
        when(has_words, col("original")).otherwise(col("doc_id")).alias("class_id"),
        "n_shingles",
        when(has_words, n_links).otherwise(0).alias("n_links"),
    )
    return SimilarDocuments(members, links.toDF("class_a", "class_b", "similarity"))
