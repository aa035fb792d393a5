"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from feedlens.llm.arrays import sizes_to_offsets, merge_intervals
from feedlens.llm.corpus import annotate, checkpoint_and_release_shuffles
from feedlens.llm.words import ALPHANUMERIC, Words

_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_RESULT_COLUMNS = {
    "n_words": "long",
    "item_ids": "array<string>",
    "spans": f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>",
}


def _normalise_texts(words: Words) -> list[str]:
    """Return each text with single spaces around its words, as one character per UTF-8 byte."""
    return [f" {text.decode('latin-1')} " for text in words.joined().to_pylist()]


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    texts = _normalise_texts(Words.of(items["text"].combine_chunks(), ALPHANUMERIC))
    for item_id, text in zip(items["item_id"].to_pylist(), texts):
        words = [word for word in text.split(" ") if word]
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for words, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            f" {' '.join(words)} ", (len(words), tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(
    automaton: ahocorasick.Automaton, texts: pa.Array, *previous: pa.ListArray
) -> list:
    """Return each text's word count, item ids and spans, merged with the ``previous`` results."""
    words = Words.of(texts, ALPHANUMERIC)
    item_ids, spans = (column.to_pylist() for column in previous)
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    intervals = [np.empty((2, 0), np.int64)]
    for doc, (text, offset) in enumerate(zip(_normalise_texts(words), words.bounds)):
        while spans[doc]:
            span = spans[doc].pop()
            intervals.append(
                offset + np.array([[span["first_word"]], [span["end_word"]]])
            )
        if len(automaton) and (matches := list(automaton.iter(text))):
            match_ends, match_values = zip(*matches)
            lengths, matched_ids = zip(*match_values)
            ends = np.searchsorted(space_offsets, space_offsets[offset] + match_ends)
            intervals.append(np.stack([ends - lengths, ends]))
            item_ids[doc] = sorted(set(item_ids[doc]).union(*set(matched_ids)))

    start, end = merge_intervals(*np.concatenate(intervals, axis=1))
    docs = words.texts_of(start)
    offsets = words.bounds[docs]
    for doc, *span in zip(
        docs, *words.spans(start, end - 1), start - offsets, end - offsets
    ):
        spans[doc].append(tuple(span))
    return [
        words.counts,
        pa.array(item_ids, pa.list_(pa.string())),
        pa.array(spans, _SPANS),
    ]


def _scan_documents(
    docs: DataFrame, items: pa.Table, window: int, keep: Sequence[str]
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast({"items": items})

    def scan_batch(*columns: pa.Array) -> list:
        # Workers cache broadcast values across tasks, so each builds the automaton only once.
        if "automaton" not in broadcast.value:
            broadcast.value["automaton"] = _build_automaton(
                broadcast.value["items"], window
            )
        return _scan_texts(broadcast.value["automaton"], *columns)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()
    )
    return annotate(docs, ["text", "item_ids", "spans"], scan_batch, schema, keep)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
    bytes_per_automaton: int = 1 << 20,
) -> DataFrame:
    """Find the ``window``-word n-grams that each document's ``text`` shares with a benchmark.

    ``benchmark`` has ``item_id`` and the text columns ``fields``, such as a question and an answer.
    A field shorter than ``window`` is a single n-gram. Words are split on non-alphanumeric ASCII
    characters, and A to Z are lowercased. In addition to the ``keep`` columns, the result has

    - ``n_words``, ``n_hit`` (words covered by any match) and ``contaminated``;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: overlapping matches merged into ranges, as ``start`` and ``end`` in code points of
      the original text and as ``first_word`` and ``end_word``.

    Texts are scanned in full, in one pass and without a shuffle. An automaton uses about 400 times
    the memory of its text, so a benchmark larger than ``bytes_per_automaton`` is split into shards
    of about that size, with one pass per shard.

    Null and empty texts have no words and match nothing. Duplicate documents are processed
    independently. Duplicate items count once, and all items that share a matched n-gram are listed.
    An item with a null id still matches but isn't listed. Other columns are ignored, and result
    columns overwrite ``keep`` columns of the same name.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = explode(array(*fields)).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = ceil(total_bytes / bytes_per_automaton)

    input_columns = list(dict.fromkeys([*keep, "text"]))
    empty_results = {
        name: array().cast(_RESULT_COLUMNS[name]) for name in ("item_ids", "spans")
    }
    result = docs.select(*input_columns).withColumns(empty_results)
    for shard in reversed(range(n_shards)):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        result = _scan_documents(
            result, shard_items, window, input_columns if shard else keep
        )
        result = checkpoint_and_release_shuffles(result) if shard else result

    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word
    )
    return result.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})
