"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlens.operators.frames import create_literal_df

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """key keys node label shard block score count n rank spans parts payload places
    first line length n_words n_removed n_chars item_ids lang_pred depth folder license""".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def replace_words(words: list[str], *positions: int) -> list[str]:
    return [f"edit{i}" if i in positions else word for i, word in enumerate(words)]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, then repartition."""
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], *extra_rows: tuple
) -> DataFrame:
    return add_conflicting_columns(
        create_literal_df(
            spark, [*texts.items(), *extra_rows], "doc_id long, text string"
        )
    )


def make_docs_with_edge_cases(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents with extra rows that must not affect the result.

    These are an exact duplicate, null and empty texts for an existing id, and a null id.
    """
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return documents(
        spark, texts, (doc_id, text), (doc_id, None), (doc_id, ""), (None, text)
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
