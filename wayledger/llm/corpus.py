"""Read and sample a corpus directory, which has one Parquet table each for documents, labels and crawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from wayledger.llm.rows import valid_utf8_text
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.operators.latest import first_per_key
from wayledger.session import apply_defaults

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{corpus_dir}/{table_name}.parquet")
    )


def get_unanimous_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) per document, excluding null ids, non-binary values and conflicting labels."""
    selected_df = labels_df.select(
        col("doc_id").cast("long"), col(label_col).alias("label")
    )
    valid_df = selected_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.filter(col("label") == col("highest")).drop("highest")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest `doc_id` hashes, prefiltering so few extra rows are shuffled."""
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    fraction = (max_rows + 10 * max_rows**0.5) / max(1, df.count())
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize up to `max_rows` (doc_id, text, label) rows, sampled from unanimous labels by id hash.

    The sampled ids are broadcast to avoid shuffling the corpus. If an id has several texts, the one that
    sorts first is used.
    """
    joined_df = docs_df.select("doc_id", "text").join(
        broadcast(sample_by_id(labels_df, max_rows)), "doc_id"
    )
    return materialize_and_clean_shuffles(
        first_per_key(joined_df.withColumn("text", valid_utf8_text()), ["doc_id"]),
        "examples",
    )
