"""Convert a raw corpus into training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's full output, and the corpus directory. All stages
process untruncated text, pass through extra columns, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from wayledger.llm import bpe, mixing
from wayledger.llm.corpus import read_table
from wayledger.llm.exact_dedup import drop_exact_duplicates
from wayledger.llm.jobs import default_tokenizer_path, build_tiered_weights
from wayledger.llm.near_dedup import NearDuplicateDetector
from wayledger.llm.quality_rules import QualityFilter, add_quality_metrics
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.operators.joins import bloom_prefilter


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules, which are calibrated on the corpus's labels.

    Null and empty texts fail. Rows with a null id are evaluated normally, and duplicate rows get the same result.
    """
    labels = read_table(spark, sf_dir, "labels")
    labelled_docs = bloom_prefilter(
        docs.select(col("doc_id").cast("long"), "text"), labels, ["doc_id"]
    )
    return QualityFilter.fit(add_quality_metrics(labelled_docs), labels).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text counts as empty; null ids rank lowest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (at least 80% Jaccard similarity on five-word shingles).

    Texts without words never match, non-null ids take precedence over null ids, and duplicate rows are kept once.
    """
    return NearDuplicateDetector(shingle_words=5, min_percent=80).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents so that each source reaches its target word count.

    Upsampled rows keep their id. Null is treated as a separate source, and texts without words are dropped.
    """
    originals = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    mixed = mixing.apply_mix(mixing.plan_mix(originals, build_tiered_weights(docs)))
    document = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return mixed.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ids, a token count and the decoded text. Null text yields no tokens."""
    return bpe.encode(docs, default_tokenizer_path(), round_trip=True).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the corpus's documents. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs
