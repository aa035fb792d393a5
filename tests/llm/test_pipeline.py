"""The documents and benchmark items here are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedlens.lineage import materialize
from feedlens.operators.frames import create_literal_df
from tests.llm.corpora import add_conflicting_columns, replace_words, generate_words
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def wrap_words(words: list[str], words_per_line: int) -> str:
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


@pytest.fixture
def data(tmp_path):
    benchmark_table = pa.table(
        {"item_id": [1], "text": [" ".join(generate_words(3, 15))]}
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_filters_expected_documents_and_retains_clean_ones(spark, data):
    footer = "Thanks for reading, and come again"
    texts = {
        1: f"{wrap_words(generate_words(1, 200), 20)}\n{footer}",
        2: f"{wrap_words(generate_words(2, 50), 20)}\n{footer}",
        3: wrap_words(generate_words(1, 200), 20),
        4: wrap_words(replace_words(generate_words(1, 200), 100), 7),
        5: wrap_words([*generate_words(5, 30), *generate_words(3, 15)], 9),
        6: wrap_words(generate_words(6, 20_000), 50),
        7: None,
        8: "",
        9: "12 345",
        10: "只有中文",
    }
    rows = [
        (n, text, "xx" if n % 2 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = create_literal_df(
        spark, [*rows, rows[0], (None, "nameless", "xx", "web", 8)], DOCUMENTS_SCHEMA
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, add_conflicting_columns(docs_df), data))
        doc_ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        }
        if name == "decontamination":
            body_text = wrap_words(generate_words(2, 50), 20)
            assert collect_sorted_rows(docs_df)[:2] == [
                rows[0],
                (2, body_text, "xx", None, len(body_text)),
            ]
    assert doc_ids_by_stage == {
        "language_id": {None, 1, 2, 3, 4, 5, 6},
        "line_dedup": {1, 2, 4, 5, 6},
        "near_duplicates": {1, 2, 5, 6},
        "decontamination": {1, 2, 6},
        "packing": {1, 2, 6},
    }


def test_handles_empty_corpus(spark, data):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data).isEmpty()
