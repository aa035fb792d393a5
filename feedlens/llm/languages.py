"""Span-level language identification.

Each word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then finds the most likely language sequence, with a penalty for each switch.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from feedlens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    factorize,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from feedlens.llm.corpus import SLICE_BYTES, annotate, map_slices
from feedlens.llm.words import ALPHANUMERIC, Words

UNDETERMINED = "und"

# Unicode letter ranges for the major scripts. All other letters share one catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SCRIPT_NUMBERS = np.arange(len(SCRIPTS) + 1)

_LONGEST_GRAM, _FEATURE_BITS = 4, 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_LANGUAGES = 256
# Minimum fraction of a language's words that must use a script to associate it with that language.
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.01
# In nats. The cap prevents a single name or loanword from forcing a language switch.
_MAX_EVIDENCE_PER_WORD = 6.0
_EXCLUDED_SCORE = -1e4


def _script_bit(code_point: int) -> int:
    for script_id, ranges in enumerate(SCRIPTS.values()):
        if any(first <= code_point <= last for first, last in ranges):
            return 1 << script_id
    return 1 << len(SCRIPTS)


class _Vocabulary:
    """Distinct words in a batch of texts, with their letter counts, scripts and hashed n-grams."""

    def __init__(self, words: Words):
        unique_idx, self.entry_of_word = factorize(words.hashes())
        starts = words.starts[unique_idx]
        self.size = len(unique_idx)
        word_bytes = words.data[
            concat_ranges(starts - 1, words.ends[unique_idx] - starts + 1)
        ].tobytes()
        text = word_bytes.decode(errors="replace").lower() + " " * _LONGEST_GRAM
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)

        script_lookup, is_letter_or_mark = (
            np.zeros(code_points.max() + 1, dtype) for dtype in (np.int32, bool)
        )
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            category = unicodedata.category(chr(code_point))[0]
            is_letter_or_mark[code_point] = category in "LM"
            script_lookup[code_point] = (
                _script_bit(code_point) if category == "L" else 0
            )
        scripts = script_lookup[code_points]
        space_idx = np.flatnonzero(code_points == ord(" "))
        self.scripts = np.bitwise_or.reduceat(scripts, space_idx[: self.size])
        self.letters = np.add.reduceat(scripts > 0, space_idx[: self.size])
        self._codes = np.where(is_letter_or_mark[code_points], code_points, 0).astype(
            np.uint64
        )
        self._entries = offsets_to_segment_ids(space_idx[: self.size + 1])

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ID and vocabulary entry ID of each n-gram.

        An n-gram may include a word boundary at either end.
        """
        num_chars = len(self._entries)
        hashes = np.ones(num_chars, np.uint64)
        feature_ids = []
        entry_ids = []
        is_within_word = np.ones(num_chars, bool)
        has_letter = np.zeros(num_chars, bool)
        for offset in range(_LONGEST_GRAM):
            code_points = self._codes[offset : offset + num_chars]
            hashes = (hashes + code_points) * GOLDEN_RATIO_64
            has_letter |= code_points > 0
            valid_idx = np.flatnonzero(is_within_word & has_letter)
            feature_ids.append(
                (hashes[valid_idx] >> 64 - _FEATURE_BITS).astype(np.int32)
            )
            entry_ids.append(self._entries[valid_idx])
            is_within_word &= (code_points > 0) | (offset == 0)
        return np.concatenate(feature_ids), np.concatenate(entry_ids)


@dataclass(frozen=True)
class LanguageModel:
    """Script bitmasks and n-gram log probabilities per language, most frequent language first."""

    languages: list[str]
    log_priors: np.ndarray
    scripts: np.ndarray
    log_shares: np.ndarray

    def word_scores(self, vocabulary: _Vocabulary) -> np.ndarray:
        """Return a score matrix with one row per vocabulary entry and one column per language.

        An extra final column covers scripts that no language in the model uses.
        """
        feature_ids, entry_ids = vocabulary.grams()
        scores = np.zeros((vocabulary.size, len(self.languages)), np.float32)
        for column, log_probs in zip(scores.T, self.log_shares):
            column[:] = (
                np.bincount(entry_ids, log_probs[feature_ids], vocabulary.size)
                / _LONGEST_GRAM
            )
        is_candidate = vocabulary.scripts[:, None] & self.scripts > 0
        max_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        relative_scores = np.maximum(scores - max_scores, -_MAX_EVIDENCE_PER_WORD)
        unknown_scores = np.where(is_candidate.any(axis=1), _EXCLUDED_SCORE, 0).astype(
            np.float32
        )
        return np.column_stack(
            [np.where(is_candidate, relative_scores, _EXCLUDED_SCORE), unknown_scores]
        )


def _count_features(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Count occurrences by language and feature. Script feature IDs follow the n-gram IDs."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    vocabulary = _Vocabulary(words)
    feature_ids, entry_ids = vocabulary.grams()
    has_script = vocabulary.scripts[:, None] >> _SCRIPT_NUMBERS & 1
    lang_ids, rows = batch["language"].to_numpy(), []
    for lang_id in np.unique(lang_ids):
        lang_entry_ids = vocabulary.entry_of_word[
            np.repeat(lang_ids == lang_id, words.counts)
        ]
        word_counts = np.bincount(lang_entry_ids, minlength=vocabulary.size)
        counts = np.append(
            np.bincount(feature_ids, word_counts[entry_ids], _NUM_FEATURES),
            word_counts @ has_script,
        )
        nonzero_idx = np.flatnonzero(counts)
        rows.append(
            np.stack(
                [
                    np.full(len(nonzero_idx), lang_id),
                    nonzero_idx,
                    counts[nonzero_idx].astype(np.int64),
                ]
            )
        )
    return list(np.concatenate(rows, axis=1))


def fit_languages(
    labelled_df: DataFrame, docs_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``docs_per_language`` rows per language.

    Sampling is based on a hash of ``doc_id``, so it is independent of row order. Rows with a null
    text or language are ignored. The model uses 1 MB per language and supports up to 256 languages.
    """
    labelled_df = labelled_df.filter(
        col("text").isNotNull() & (col("lang") != UNDETERMINED)
    )
    doc_counts_df = (
        labelled_df.groupBy("lang")
        .agg(F.count("*").alias("n"))
        .orderBy(desc("n"), "lang")
    )
    doc_counts = dict(doc_counts_df.take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")

    lang_id = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    doc_count = get(
        lit(list(doc_counts.values())).cast("array<long>"), lang_id.cast("int")
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("doc_id"), doc_count) < docs_per_language
    )
    schema = "language long, feature long, n long"
    totals = (
        map_slices(
            sample_df.select(lang_id.alias("language"), "text"), _count_features, schema
        )
        .groupBy("language", "feature")
        .agg(F.sum("n"))
        .toArrow()
    )
    lang_ids, feature_ids, values = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(
        (len(doc_counts), _NUM_FEATURES + len(_SCRIPT_NUMBERS)), np.float32
    )
    counts[lang_ids, feature_ids] = values

    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_FEATURES])
    )
    background = _SMOOTHING * (
        ngram_probs.sum(axis=0) / max(len(doc_counts), 1) + 1 / _NUM_FEATURES
    )
    return LanguageModel(
        languages=list(doc_counts),
        log_priors=np.log(
            [count / sum(doc_counts.values()) for count in doc_counts.values()]
        ),
        scripts=(script_probs >= _MIN_SCRIPT_SHARE) @ (1 << _SCRIPT_NUMBERS),
        log_shares=np.log(ngram_probs + background),
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return each row's state on the highest-scoring path through its segment.

    Each time step is vectorised across all segments. Segments are sorted by descending length, so
    the active ones always form a prefix.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    best_states = np.empty(len(scores), np.int16)
    is_self_transition = np.empty(scores.shape, bool)
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts):
        row_idx = starts[:num_active] + step
        path_scores = path_scores[:num_active]
        path_scores = np.maximum(path_scores, -penalty) + scores.take(row_idx, axis=0)
        path_scores -= path_scores.max(axis=1, keepdims=True)
        best_states[row_idx], is_self_transition[row_idx] = (
            path_scores.argmax(axis=1),
            path_scores >= -penalty,
        )

    states = best_states
    for step in range(len(active_counts) - 1, 0, -1):
        row_idx = starts[: active_counts[step]] + step - 1
        next_states = states[row_idx + 1]
        states[row_idx] = np.where(
            is_self_transition[row_idx, next_states], next_states, best_states[row_idx]
        )
    return states


def _identify_batch(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> list:
    words = Words.of(texts, ALPHANUMERIC)
    vocabulary = _Vocabulary(words)
    alpha_word_idx = np.flatnonzero(vocabulary.letters[vocabulary.entry_of_word])
    entry_ids = vocabulary.entry_of_word[alpha_word_idx]
    doc_offsets = np.searchsorted(alpha_word_idx, words.bounds)
    has_letters = np.diff(doc_offsets) > 0
    scores = model.word_scores(vocabulary).take(entry_ids, axis=0)
    scores[doc_offsets[:-1][has_letters], :-1] += model.log_priors
    states = viterbi(scores, doc_offsets, switch_penalty)
    doc_idx = offsets_to_segment_ids(doc_offsets)

    span_offsets = find_run_offsets(doc_idx, states)
    first_idx = span_offsets[:-1]
    last_idx = span_offsets[1:] - 1
    states = states[first_idx]
    doc_idx = doc_idx[first_idx]
    letter_counts = np.add.reduceat(vocabulary.letters[entry_ids], first_idx)
    span_scores = np.add.reduceat(scores, first_idx).astype(np.float64)
    confidence = np.exp(
        span_scores[np.arange(len(first_idx)), states]
        - np.logaddexp.reduce(span_scores, axis=1)
    )
    doc_scores = np.zeros((len(texts), scores.shape[1]))
    np.add.at(
        doc_scores,
        (doc_idx, states),
        confidence * letter_counts / np.bincount(doc_idx, letter_counts)[doc_idx],
    )
    doc_scores[:, -1] = 0

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            *words.spans(alpha_word_idx[first_idx], alpha_word_idx[last_idx]),
            labels.take(states),
        ],
        ["start", "end", "lang"],
    )
    return [
        labels.take(
            np.where(has_letters, doc_scores.argmax(axis=1), len(model.languages))
        ),
        np.minimum(doc_scores.max(axis=1), 1),
        to_list_array(spans, np.searchsorted(doc_idx, np.arange(len(doc_offsets)))),
    ]


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Identify the languages in each row's full ``text``. No other column affects the prediction.

    Returns the ``keep`` columns plus ``spans`` (``start`` and ``end`` in code points, and
    ``lang``), the dominant language ``lang_pred``, and its ``score``: the fraction of all letters
    that fall in its spans, weighted by span confidence. ``switch_penalty`` is in nats.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model is empty. Spans in an unknown script are labelled ``und``. Ties are broken by training
    frequency, so a text with only such spans gets the most frequent language with score 0.
    Duplicate rows are scored independently. Output columns replace same-named ``keep`` columns.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    return annotate(
        docs_df,
        ["text"],
        lambda texts: _identify_batch(
            LanguageModel(**broadcast_model.value), switch_penalty, texts
        ),
        "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
        keep,
        limit=2 * SLICE_BYTES,
    )
