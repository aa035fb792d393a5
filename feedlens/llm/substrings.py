"""Remove passages duplicated across documents using prefix doubling over word windows.

A window can only repeat if both of its halves do. All short (seed) windows are therefore compared
once, and each subsequent level combines only the repeated windows into windows twice as long. A
longer window's hash is derived from the hashes of its halves (Karp, Miller and Rosenberg, 1972), so
only the first level reads the text.

Duplicated text would never be pruned. When several documents share the same *seed run*, a maximal
run of consecutive repeated seed windows, only the document with the lowest id carries it to later
levels. That document represents the others, in which the entire run is known to repeat.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten, lit, size

from feedlens.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    combined,
    from_lists,
    merge_intervals,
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
from feedlens.llm.sharing import Occurrences, SharedOccurrences, find_shared_keys
from feedlens.llm.words import CASE_SENSITIVE, Words, window_hashes
from feedlens.operators.frames import create_literal_df, union_by_name

_BYTES_PER_WORD = 6
# In a large corpus, nearly all windows shorter than this repeat, so they would prune nothing.
_MIN_SEED_WORDS = 5

_SEED_RUNS_SCHEMA = "starts array<int>, sizes array<long>, names array<long>"


class WindowLevel(NamedTuple):
    """The ``windows`` of a given length that occur in multiple documents.

    The second level also has ``copies``: the first and last seed of each seed run shared by multiple
    documents. From that level on, windows inside such a run count only for the lowest document id.
    """

    length: int
    windows: DataFrame
    copies: DataFrame | None


def window_lengths(min_words: int) -> list[int]:
    """Return lengths that double up to ``min_words``. Halves of an odd length overlap by a word."""
    lengths = [min_words]
    while ceil(lengths[0] / 2) >= _MIN_SEED_WORDS:
        lengths.insert(0, ceil(lengths[0] / 2))
    return lengths


def _hash_seed_windows(length: int, batch: pa.RecordBatch) -> Occurrences:
    words = Words.of(batch["text"], CASE_SENSITIVE)
    window_counts = np.maximum(words.counts - length + 1, 0)
    doc_idx = np.repeat(np.arange(len(batch)), window_counts)
    positions = concat_ranges(0, window_counts)
    return (
        window_hashes(words.hashes(), words.bounds[doc_idx] + positions, length),
        doc_idx,
        positions,
    )


def _combine_window_pairs(
    step: int, hashes: np.ndarray, doc_idx: np.ndarray, positions: np.ndarray
) -> Occurrences:
    # Every sub-window of a repeated window also repeats, so the right half is ``step`` entries ahead.
    packed_positions = doc_idx << 32 | positions
    left = np.flatnonzero(packed_positions[step:] - packed_positions[:-step] == step)
    return combined(hashes[left], hashes[left + step]), doc_idx[left], positions[left]


def _extend_windows(step: int, batch: pa.RecordBatch) -> Occurrences:
    """Combine each repeated window with the repeated window starting ``step`` words later."""
    hashes, doc_idx, positions, _ = SharedOccurrences.of(batch["shared"])
    return _combine_window_pairs(step, hashes, doc_idx, positions)


def _find_seed_runs(step: int, shared: pa.Array) -> list[pa.ListArray]:
    """Return the starts, sizes and seed hashes of runs longer than ``step`` seeds, per document."""
    hashes, doc_idx, positions, _ = SharedOccurrences.of(shared)
    run_offsets = find_run_offsets(doc_idx, positions - np.arange(len(positions)))
    long_runs = np.flatnonzero(np.diff(run_offsets) > step)
    run_starts = run_offsets[long_runs]
    sizes = np.diff(run_offsets)[long_runs]
    offsets = np.searchsorted(doc_idx[run_starts], np.arange(len(shared) + 1))
    return [
        to_list_array(positions[run_starts], offsets),
        to_list_array(sizes, offsets),
        to_list_array(
            hashes[concat_ranges(run_starts, sizes)].astype(np.int64),
            sizes_to_offsets(sizes)[offsets],
        ),
    ]


def _seed_run_endpoints(step: int, batch: pa.RecordBatch) -> Occurrences:
    """Return the first and last seed of each run, both keyed by a hash of the entire run."""
    (starts, offsets), (sizes, _), (hashes, _) = map(
        from_lists, _find_seed_runs(step, batch["shared"])
    )
    positional_hashes = combined(hashes.astype(np.uint64), concat_ranges(0, sizes))
    run_hashes = np.add.reduceat(positional_hashes, sizes_to_offsets(sizes)[:-1])
    endpoints = np.column_stack([starts, starts + sizes - 1]).ravel()
    return run_hashes.repeat(2), offsets_to_segment_ids(offsets).repeat(2), endpoints


def _extend_uncopied_windows(step: int, batch: pa.RecordBatch) -> Occurrences:
    """Like :func:`_extend_windows`, but skip seed runs that also occur in a lower-id document."""
    starts, offsets = from_lists(batch["starts"])
    (sizes, _), (hashes, _) = from_lists(batch["sizes"]), from_lists(batch["names"])
    doc_idx = offsets_to_segment_ids(offsets)
    copies = SharedOccurrences.of(batch["shared"])
    is_copy = np.isin(
        doc_idx << 32 | starts, (copies.rows << 32 | copies.places)[copies.later]
    )
    seeds = (
        hashes.astype(np.uint64),
        doc_idx.repeat(sizes),
        concat_ranges(starts, sizes),
    )
    keep = ~is_copy.repeat(sizes)
    return _combine_window_pairs(step, *(column[keep] for column in seeds))


def iter_repeated_windows(
    corpus: Corpus, lengths: Iterable[int]
) -> Iterator[WindowLevel]:
    """Yield the windows of each length that occur in multiple documents, until none remain.

    A level is only valid until the next one is requested, at which point its files are deleted.
    """
    level = None
    prev_length = 0
    num_candidates = corpus.measure_text_bytes() // _BYTES_PER_WORD
    for level_index, length in enumerate(lengths):
        step, copies = length - prev_length, None
        if level_index == 0:
            input_df = corpus.texts
            window_fn = partial(_hash_seed_windows, length)
        elif level_index == 1:
            endpoints_fn = partial(_seed_run_endpoints, step)
            copies = checkpoint_and_release_shuffles(
                find_shared_keys(
                    level.rows, "doc_id", endpoints_fn, 2 * num_candidates // (step + 1)
                )
            )
            seed_runs_fn = partial(_find_seed_runs, step)
            seed_runs = annotate(
                level.rows, ["shared"], seed_runs_fn, _SEED_RUNS_SCHEMA, ["doc_id"]
            )
            input_df = seed_runs.filter(size("starts") > 0).join(
                copies, "doc_id", "left"
            )
            window_fn = partial(_extend_uncopied_windows, step)
        else:
            input_df = level.rows
            window_fn = partial(_extend_windows, step)
        next_level = ScratchTable(
            find_shared_keys(input_df, "doc_id", window_fn, num_candidates)
        )
        if level is not None:
            level.drop()
        level, prev_length = next_level, length
        yield WindowLevel(length, level.rows, copies)
        num_candidates = level.rows.agg(F.sum("count")).first()[0]
        if not num_candidates:
            break
    level.drop()


def _word_ranges(
    packed_positions: np.ndarray, length: int, num_docs: int
) -> pa.ListArray:
    """Return the word ranges covered by these windows as flat (start, end) pairs per document."""
    edges = np.column_stack(
        merge_intervals(packed_positions, packed_positions + length)
    ).ravel()
    return to_list_array(
        edges & 0xFFFFFFFF, np.searchsorted(edges >> 32, np.arange(num_docs + 1))
    )


def _covered_words(length: int, shared: pa.Array) -> list[pa.Array]:
    """Return the word ranges covered by windows that also occur in a lower-id document."""
    _, doc_idx, positions, is_duplicate = SharedOccurrences.of(shared)
    return [
        _word_ranges((doc_idx << 32 | positions)[is_duplicate], length, len(shared))
    ]


def _copied_words(seed: int, length: int, doubling: bool, copies: pa.Array) -> list:
    """Return the word ranges and longest window length that doubling would find in copied runs."""
    _, doc_idx, positions, is_duplicate = SharedOccurrences.of(copies)
    doc_idx, is_duplicate, (first, last) = (
        doc_idx[::2],
        is_duplicate[::2],
        positions.reshape(-1, 2).T,
    )
    word_counts = last - first + seed
    packed_positions = concat_ranges(
        (doc_idx << 32 | first)[is_duplicate],
        np.maximum(word_counts[is_duplicate] - length + 1, 0),
    )
    is_long_enough = word_counts >= length
    max_lengths = np.zeros(len(copies), np.int64)
    doublings = (
        np.log2(word_counts[is_long_enough] // length).astype(np.int64)
        if doubling
        else 0
    )
    np.maximum.at(max_lengths, doc_idx[is_long_enough], length << doublings)
    return [_word_ranges(packed_positions, length, len(copies)), max_lengths]


def _remove_covered_words(
    texts: pa.Array, covered: pa.ListArray, longest_repeat: pa.Array
) -> list:
    words = Words.of(texts, CASE_SENSITIVE)
    edges, offsets = from_lists(covered)
    starts, ends = merge_intervals(
        *(edges + words.bounds[offsets_to_segment_ids(offsets)]).reshape(-1, 2).T
    )
    removed_idx = concat_ranges(starts, ends - starts)
    keep = np.ones(len(words.starts), bool)
    keep[removed_idx] = False
    spans = pa.StructArray.from_arrays(words.spans(starts, ends - 1), ["start", "end"])
    return [
        words.joined(keep).view(pa.string()),
        words.counts,
        np.diff(np.searchsorted(removed_idx, words.bounds)),
        to_list_array(spans, np.searchsorted(starts, words.bounds)),
        longest_repeat.fill_null(0),
    ]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    measure_repeats: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared verbatim using 64-bit hashes. Matches are found
    on the original input, and repeats within a single document are ignored. The result has one row
    per document with:

    - ``text``: the remaining words, joined by a single space;
    - ``n_words`` and ``n_removed``;
    - ``removed_spans``: the ``start`` and ``end`` of each removed span in the original text, in code
      points;
    - ``longest_repeat``: the largest length ``min_words * 2**k`` at which the document shares a
      sequence with any other, or 0. This distinguishes quotations from mirrored documents. If
      ``measure_repeats`` is false, doubling stops at ``min_words``, which removes the same words
      faster.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are
    dropped unless listed in ``keep``.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = Corpus.of(docs, keep)
    extra_lengths = (
        (min_words << doublings for doublings in count(1)) if measure_repeats else ()
    )
    match_dfs = [
        create_literal_df(
            docs.sparkSession, [], "doc_id long, length long, cuts array<long>"
        )
    ]
    lengths = window_lengths(min_words)
    for length, windows, copies in iter_repeated_windows(
        corpus, chain(lengths, extra_lengths)
    ):
        if copies is not None:
            copied_words_fn = partial(
                _copied_words, lengths[0], min_words, measure_repeats
            )
            match_dfs.append(
                annotate(
                    copies,
                    ["shared"],
                    copied_words_fn,
                    "cuts array<long>, length long",
                    ["doc_id"],
                )
            )
        if length == min_words:
            covered_words_fn = partial(_covered_words, length)
            matches = annotate(
                windows, ["shared"], covered_words_fn, "cuts array<long>", ["doc_id"]
            )
        else:
            matches = windows.select("doc_id")
        if length >= min_words:
            match_dfs.append(
                checkpoint_and_release_shuffles(
                    matches.withColumn("length", lit(length))
                )
            )
    matches_by_doc = (
        union_by_name(*match_dfs)
        .groupBy("doc_id")
        .agg(
            flatten(collect_list("cuts")).alias("_cuts"),
            F.max("length").alias("_length"),
        )
    )
    return annotate(
        corpus.rows.join(matches_by_doc, "doc_id", "left"),
        ["text", "_cuts", "_length"],
        _remove_covered_words,
        "text string, n_words long, n_removed long,"
        " removed_spans array<struct<start: long, end: long>>, longest_repeat long",
        ["doc_id", *keep],
    )
