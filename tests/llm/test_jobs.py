"""Validate the jobs on the sample tables against SQL, brute-force results or held-out labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape
from math import ceil
from statistics import fmean

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm import jobs, jobs_sql
from feedlens.llm.__main__ import main
from feedlens.llm.tokens import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import read_stored_rows
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near_duplicates", "benchmark_overlap"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with connect_duckdb(sample_dir) as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result_df = job(spark, sample_dir)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


def test_page_texts_extracts_article_blocks(spark, sample_dir, output):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_stored_rows(sample_dir, "pages", "page_id", "html")
    main(["page_texts", "--data", sample_dir, "--save", output])
    actual = collect_sorted_rows(spark.read.parquet(output), "page_id", "text")
    assert actual == sorted(
        (page_id, extract_article_text(html)) for page_id, html in pages
    )


def test_repeated_passages_matches_brute_force(spark, sample_dir, texts):
    expected = brute_force.without_repeated_passages(texts)
    actual = collect_sorted_rows(
        jobs.repeated_passages(spark, sample_dir).drop("longest_repeat")
    )
    assert actual == [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]


def test_line_dedup_removes_duplicates_and_retains_most_distinct_lines(
    spark, sample_dir, texts
):
    def count_lines(texts) -> Counter:
        return Counter(
            line for line in "\n".join(texts).split("\n") if re.search(r"\w", line)
        )

    deduped_counts = count_lines(
        text
        for (text,) in collect_sorted_rows(
            jobs.distinct_lines(spark, sample_dir), "text"
        )
    )
    original_counts = count_lines(texts.values())
    assert (
        max(deduped_counts.values()) == 1
        and deduped_counts.keys() < original_counts.keys()
    )
    assert len(deduped_counts) > 0.9 * len(original_counts)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = collect_sorted_rows(
        jobs.document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in actual] == expected_split
    assert (
        fmean(lang == labels[doc_id] for doc_id, held_out, lang in actual if held_out)
        > 0.98
    )


def test_recall_of_similar_embeddings(spark, large_sample_dir):
    vectors = dict(
        read_stored_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in brute_force.find_nearest_neighbors(vectors, query_id)
    }
    actual = collect_sorted_rows(
        jobs.similar_embeddings(spark, large_sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_packed_documents_uses_near_minimal_sequence_count(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER))
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece)))
    packed_df = jobs.packed_documents(spark, sample_dir)
    actual = collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "ids_crc32", "sequence_id"
    )
    assert [row[:4] for row in actual] == expected
    assert (
        len({row[4] for row in actual})
        <= ceil(sum(row[2] for row in actual) / 2048) + 1
    )
