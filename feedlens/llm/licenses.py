"""File-level licence detection across a collection of repositories.

Candidate passages are matched to templates by the cosine similarity of sparse TF-IDF vectors of
word unigrams and bigrams. A file without a notice inherits from the nearest licence file in its
folder or an ancestor folder.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    lit,
    max_by,
    nvl,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from feedlens.llm.arrays import (
    sizes_to_offsets,
    combined,
    find_sorted_indices,
    merge_intervals,
    offsets_to_segment_ids,
    concat_ranges,
)
from feedlens.llm.corpus import annotate, map_slices, checkpoint_and_release_shuffles
from feedlens.llm.license_templates import TEMPLATES, Template
from feedlens.llm.words import ALPHANUMERIC, Words
from feedlens.operators.joins import salted_join

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)^((un)?licen[sc]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
# Maximum consecutive non-template words allowed within a run, e.g. a copyright holder's name.
_MAX_GAP = 3
# Minimum passage length. Anything shorter can only be a mention of a licence name.
_MIN_WORDS = 3


class _TermIndex:
    """Inverted index from unigrams and bigrams to the templates that contain them."""

    def __init__(self, templates: Sequence[Template]):
        self.templates = templates
        words = Words.of(
            pa.array([template.text for template in templates]), ALPHANUMERIC
        )
        self._hashes = np.setdiff1d(self._hashed(words), np.uint64(0))
        self.size = len(self._hashes)
        self.longest = words.counts.max()
        self.terms, self.holders, self.counts = self.postings(
            self.find(words), words.bounds
        )
        keywords = Words.of(
            pa.array([template.keywords for template in templates]), ALPHANUMERIC
        )
        ids_by_template = np.split(self.find(keywords)[0], keywords.bounds[1:-1])
        self.keywords = [
            frozenset(keyword_ids.tolist()) for keyword_ids in ids_by_template
        ]
        if any(not keyword_ids or -1 in keyword_ids for keyword_ids in self.keywords):
            raise ValueError("every template needs keywords that occur in its text")

    @staticmethod
    def _hashed(words: Words) -> np.ndarray:
        unigrams = words.hashes()
        bigrams = combined(unigrams, np.roll(unigrams, -1))
        bigrams[words.bounds[1:][words.counts > 0] - 1] = 0
        return np.stack([unigrams, bigrams])

    def find(self, words: Words) -> np.ndarray:
        """Return two rows of term IDs: the unigram and bigram starting at each word.

        Terms that are not in the index get -1.
        """
        return np.stack(
            [find_sorted_indices(self._hashes, row) for row in self._hashed(words)]
        )

    @staticmethod
    def postings(term_ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the term ID, text index and count of each distinct pair, sorted by term."""
        packed_keys, counts = np.unique(
            (term_ids << 32 | offsets_to_segment_ids(offsets))[term_ids >= 0],
            return_counts=True,
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts

    def document_frequencies(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Count the texts containing each term. An extra term ID holds the total text count."""
        words = Words.of(batch["text"], ALPHANUMERIC)
        term_ids, _, _ = self.postings(self.find(words), words.bounds)
        counts = np.append(np.bincount(term_ids, minlength=self.size), len(batch))
        return [np.flatnonzero(counts), counts[counts > 0]]


class _Scorer:
    def __init__(self, index: _TermIndex, file_counts: np.ndarray):
        self._terms = index
        num_docs = file_counts[-1] + len(index.templates)
        doc_freqs = file_counts[:-1] + np.bincount(index.terms)
        self._idf = np.log((1 + num_docs) / (1 + doc_freqs)) + 1
        weights = (1 + np.log(index.counts)) * self._idf[index.terms]
        self._weights = (
            weights / np.sqrt(np.bincount(index.holders, weights**2))[index.holders]
        )
        self._bounds = np.searchsorted(index.terms, np.arange(index.size + 1))
        self._is_cue = np.zeros(index.size + 1, bool)
        self._is_cue[
            [
                max(keyword_ids, key=self._idf.__getitem__)
                for keyword_ids in index.keywords
            ]
        ] = True
        self._keywords = list(frozenset().union(*index.keywords))

    def _cosines(self, passage: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between a passage and the templates.

        Out-of-vocabulary terms add to the norm at the mean IDF, lowering every template's score.
        """
        term_ids, counts = np.unique(passage[passage >= 0], return_counts=True)
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        norm = np.sqrt(
            weights @ weights + np.sum(passage < 0) * self._idf[term_ids].mean() ** 2
        )
        posting_counts = self._bounds[term_ids + 1] - self._bounds[term_ids]
        posting_idx = concat_ranges(self._bounds[term_ids], posting_counts)
        products = self._weights[posting_idx] * np.repeat(
            weights / norm, posting_counts
        )
        return np.bincount(self._terms.holders[posting_idx], products)

    @staticmethod
    def _joined(
        words: Words, starts: np.ndarray, ends: np.ndarray, distance: int
    ) -> np.ndarray:
        """Merge each text's spans within ``distance`` words, returning rows of starts and ends."""
        text_keys = words.texts_of(starts) << 32
        starts, ends = merge_intervals(text_keys | starts, text_keys | ends + distance)
        return np.stack([starts, ends - distance]) & 0xFFFFFFFF

    def _bridges(
        self, words: Words, term_ids: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Find the minimal spans of runs covering all of a template's keywords, at any distance."""
        positions = concat_ranges(runs[0], runs[1] - runs[0])
        positions = positions[np.isin(term_ids[0, positions], self._keywords)]
        spans = []
        for keyword_ids in set(self._terms.keywords):
            last_idx = positions[np.isin(term_ids[0, positions], list(keyword_ids))]
            occurrences = [
                np.where(term_ids[0, last_idx] == keyword_id, last_idx, -1)
                for keyword_id in keyword_ids
            ]
            first_idx = np.maximum.accumulate(occurrences, axis=1).min(axis=0)
            windows = np.stack([first_idx, last_idx])[
                :, words.texts_of(first_idx) == words.texts_of(last_idx)
            ]
            first_run, last_run = np.searchsorted(runs[0], windows, "right") - 1
            spans.append([runs[0, first_run], runs[1, last_run]])
        return np.hstack(spans)

    def _passages(
        self, words: Words, term_ids: np.ndarray, full_texts: np.ndarray
    ) -> set[tuple]:
        """Return (start, end, length) for each candidate span with a template's rarest keyword.

        Candidates are runs of template bigrams (contiguous or with gaps), headers from their first
        run to their last, spans covering a template's keywords, and the entire texts indexed by
        ``full_texts``. Length counts only words in runs, so unrelated text cannot boost a span.
        """
        bigram_idx = np.flatnonzero(term_ids[1] >= 0)
        keyword_idx = np.flatnonzero(self._is_cue[term_ids[0]])
        contiguous_runs = self._joined(words, bigram_idx, bigram_idx + 2, 0)
        runs = self._joined(words, *contiguous_runs, _MAX_GAP + 1)
        phrases = runs[:, runs[1] - runs[0] >= _MIN_WORDS]
        headers = self._joined(words, *phrases, self._terms.longest)
        file_spans = [words.bounds[full_texts], words.bounds[full_texts + 1]]
        starts, ends = np.hstack(
            [
                contiguous_runs,
                runs,
                headers,
                self._bridges(words, term_ids, runs),
                file_spans,
            ]
        )
        in_run = np.zeros(term_ids.shape[1], bool)
        in_run[concat_ranges(runs[0], runs[1] - runs[0])] = True
        in_run_cumsum = sizes_to_offsets(in_run)
        has_keyword = np.searchsorted(keyword_idx, ends) > np.searchsorted(
            keyword_idx, starts
        )
        is_candidate = has_keyword & (ends - starts >= _MIN_WORDS)
        return set(
            zip(
                *np.stack([starts, ends, in_run_cumsum[ends] - in_run_cumsum[starts]])[
                    :, is_candidate
                ].tolist()
            )
        )

    def best_matches(
        self, threshold: float, texts: pa.Array, full_texts: pa.Array
    ) -> list[pa.Array]:
        words = Words.of(texts, ALPHANUMERIC)
        term_ids = self._terms.find(words)
        matches_by_text = [[] for _ in range(len(texts))]
        full_texts = np.flatnonzero(full_texts.to_numpy(zero_copy_only=False))
        for start, end, length in self._passages(words, term_ids, full_texts):
            passage = np.append(term_ids[0, start:end], term_ids[1, start : end - 1])
            similarities = self._cosines(passage).round(9)
            passage_terms = set(passage.tolist())
            for template_idx in np.flatnonzero(similarities >= threshold):
                if self._terms.keywords[template_idx] <= passage_terms:
                    template = self._terms.templates[template_idx]
                    weighted_score = similarities[template_idx] * length
                    match = (
                        template.fallback,
                        -weighted_score,
                        template.license,
                        similarities[template_idx],
                    )
                    matches_by_text[words.texts_of(start)].append(match)
        licenses, scores = zip(
            *(
                min(matches)[2:] if matches else (None, None)
                for matches in matches_by_text
            )
        )
        return [pa.array(licenses, pa.string()), pa.array(scores, pa.float64())]


def detect_licenses(
    files_df: DataFrame,
    keep: Sequence[str],
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.6,
    is_license_file: Column | bool = False,
) -> DataFrame:
    """Detect the ``license`` anywhere in each row's ``text``, with cosine similarity as ``score``.

    Document frequencies are computed over all files and templates. Matches that meet ``threshold``
    are ranked by similarity times length, with ties broken by ascending licence name.
    Where ``is_license_file`` is true, the full text is also scored.
    """
    index = _TermIndex(templates)
    doc_freqs_df = map_slices(
        files_df.select("text"), index.document_frequencies, "term long, n long"
    )
    file_counts = np.zeros(index.size + 1)
    for term_id, count in doc_freqs_df.groupBy("term").sum("n").collect():
        file_counts[term_id] = count
    match_batch = partial(_Scorer(index, file_counts).best_matches, threshold)
    flagged_df = files_df.withColumn("_whole", lit(is_license_file))
    return annotate(
        flagged_df,
        ["text", "_whole"],
        match_batch,
        "license string, score double",
        keep,
    )


def _find_nearest_license_files(files_df: DataFrame) -> DataFrame:
    """Return each ``folder``'s top-scoring licence file, falling back to the nearest ancestor's."""
    candidate = struct("score", "license", "path")
    folder_licenses_df = (
        files_df.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.max(candidate).alias("governing"))
    )
    depths = sequence(lit(1), size("folder"))
    prefixes = transform(depths, lambda depth: F.slice("folder", 1, depth))
    folders_df = checkpoint_and_release_shuffles(files_df.select("folder").distinct())
    ancestors_df = folders_df.withColumn("ancestor", explode(prefixes))
    return (
        salted_join(ancestors_df, folder_licenses_df, ["ancestor"])
        .groupBy("folder")
        .agg(max_by("governing", size("ancestor")).alias("governing"))
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Resolve each file's licence from the ``doc_id``, ``repo``, ``path`` and ``text`` columns.

    Returns the first three columns plus ``license``, ``score``, ``license_path`` (the file that
    declares the licence) and ``basis``: ``notice`` for a file's own header, ``license_file`` for
    files named like LICENSE or COPYING, ``inherited``, or ``none`` (with null licence columns).
    A licence file that matches no template is ``NOASSERTION`` and still overrides those in ancestor
    folders. If a folder has several, the highest score is used, with ties broken by licence and
    path in descending order.

    Texts are scanned in full; null or empty texts have no notice. Files with a null repository or
    path neither inherit nor propagate a licence. Duplicate rows are scored independently. Other
    columns are ignored.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    folder = concat(
        array("repo"), F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    )
    is_license_file = nvl(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE), lit(False)
    )
    typed_df = files_df.withColumn("repo", col("repo").cast("string"))
    keep = ["doc_id", "repo", "path"]
    scanned_df = checkpoint_and_release_shuffles(
        detect_licenses(
            typed_df, keep, templates, threshold, is_license_file
        ).withColumns(
            {
                "folder": when(col("repo").isNotNull(), folder),
                "is_license_file": is_license_file,
                "license": nvl("license", when(is_license_file, UNRECOGNISED)),
            }
        )
    )
    has_own_license = col("license").isNotNull()
    source = when(has_own_license, struct("score", "license", "path")).otherwise(
        col("governing")
    )
    basis = (
        when(col("is_license_file"), "license_file")
        .when(has_own_license, "notice")
        .when(col("governing").isNotNull(), "inherited")
        .otherwise("none")
    )
    return salted_join(
        scanned_df, _find_nearest_license_files(scanned_df), ["folder"], "left"
    ).select(
        "doc_id",
        "repo",
        "path",
        source.license.alias("license"),
        source.score.alias("score"),
        source.path.alias("license_path"),
        basis.alias("basis"),
    )
