"""Jobs that run the corpus operators on a data directory with production parameters.

Each job reports on every row of its input table. Long outputs are hashed so that runs are cheap to
compare; the operators themselves return the full texts, spans and token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from feedlens.llm.decontamination import find_contamination
from feedlens.llm.html_text import extract_main_text
from feedlens.llm.jaccard import near_duplicate_groups
from feedlens.llm.languages import fit_languages, identify_languages
from feedlens.llm.lines import remove_repeated_lines
from feedlens.llm.neighbours import nearest_neighbours
from feedlens.llm.packing import pack_pieces
from feedlens.llm.substrings import remove_repeated_passages
from feedlens.llm.tokens import tokenize_documents, get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def similar_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % query_every == 0))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks = tokenize_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with earlier ones, in passages of 13 or more words."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_languages(docs.filter(~col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
