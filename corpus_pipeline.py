"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, nvl

from feedlens.llm.corpus import Corpus, ScratchTable
from feedlens.llm.decontamination import find_contamination
from feedlens.llm.jaccard import near_duplicate_groups
from feedlens.llm.jobs import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER, read_table
from feedlens.llm.languages import fit_languages, identify_languages
from feedlens.llm.lines import remove_repeated_lines
from feedlens.llm.packing import pack_pieces
from feedlens.llm.tokens import tokenize_documents, get_tokenizer_path

_METADATA = ("lang", "source", "n_chars")
COLUMNS = ("doc_id", "text", *_METADATA)

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written largely in one of the languages found in the ``lang`` column.

    Null texts and texts without letters are dropped. Missing labels are filled with the predicted
    language. If no document is labeled, no model can be trained and every text containing a letter
    is kept. Duplicate rows are evaluated independently, and extra columns are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*COLUMNS)
    return (
        identify_languages(docs, model, keep=COLUMNS)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", nvl("lang", "lang_pred"))
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left without words.

    The output has one row per ``doc_id``. Rows with a null ID and extra columns are dropped.
    """
    return (
        remove_repeated_lines(docs, keep=_METADATA)
        .filter(col("n_removed") < col("n_lines"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``.

    Null and empty texts never count as duplicates. Rows with a null ID and extra columns are
    dropped.
    """
    duplicates_df = near_duplicate_groups(docs).filter(
        col("doc_id") != col("component_id")
    )
    return Corpus.of(docs, _METADATA).rows.join(duplicates_df, "doc_id", "anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are evaluated independently, and extra columns are
    dropped.
    """
    flagged_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), keep=COLUMNS
    )
    return flagged_df.filter(~col("contaminated")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    A null or empty text produces only the end-of-document token.
    """
    chunks_df = tokenize_documents(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and deleted once the
    next stage has consumed it.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
