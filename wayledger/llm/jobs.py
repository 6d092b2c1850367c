"""Ready-to-run jobs over a corpus directory. Each applies one operator to a table and returns per-row results."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    row_number,
    sha2,
    size,
)

from wayledger.llm import bpe, mixing, resampling, sharding
from wayledger.llm.corpus import get_unanimous_labels, sample_labelled_texts, read_table
from wayledger.llm.exact_dedup import label_duplicates
from wayledger.llm.near_dedup import NearDuplicateDetector
from wayledger.llm.quality_rules import QualityFilter, add_quality_metrics
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.llm.suffix_dedup import remove_duplicate_substrings
from wayledger.llm.toxicity_training import fit_toxicity
from wayledger.llm.url_filter import classify_urls
from wayledger.scratch import output_folder

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    feature_cols = ("n_hits", "n_misspelled", "abuse", "peak_abuse", "quotation")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *feature_cols
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page using the longest rule that matches its URL."""
    rules = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def shard_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size. Later runs update the previously stored slot map."""
    doc_slots = sharding.assign_virtual_slots(read_table(spark, data_dir, "documents"))
    doc_slots = materialize_and_clean_shuffles(
        doc_slots.select("doc_id", "size", "text_crc32", "virtual_slot"), "placed"
    )
    map_store = sharding.SlotMapStore(
        spark, f"{output_folder(spark, output_dir)}/slot_maps"
    )
    version = map_store.rebalance(doc_slots, shards)
    return sharding.assign_shards(doc_slots, map_store.read(version)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(version).alias("map_version"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(
        docs, tokenizer_path or default_tokenizer_path(), round_trip=True
    )
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    digests = sha2(ids, 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, including repeats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, build_tiered_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def importance_sample(
    spark: SparkSession, data_dir: str, max_target_documents: int = 50_000
) -> DataFrame:
    """Resample the corpus towards documents labelled high quality, keeping a fraction equal to the positive rate."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = get_unanimous_labels(read_table(spark, data_dir, "labels"), "quality")
    target = sample_labelled_texts(
        docs, labels.filter("label = 1"), max_target_documents
    )
    keyed = resampling.add_gumbel_keys(
        resampling.add_importance_weights(docs, resampling.fit_log_ratios(docs, target))
    )
    keyed = materialize_and_clean_shuffles(keyed.drop("text"), "importance")
    positive_rate = labels.agg(coalesce(avg("label"), lit(1.0))).first()[0]
    return resampling.mark_top_k(keyed, round(positive_rate * keyed.count()))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove passages found in an earlier document, returning removal counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes
    )
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents and mark the smallest ID in each cluster as kept."""
    return NearDuplicateDetector(shingle_words).label(
        read_table(spark, data_dir, "documents")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact-duplicate documents and mark the largest ID in each group as kept."""
    labelled = label_duplicates(read_table(spark, data_dir, "documents"))
    return labelled.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents as kept if they pass the fixed rules and the anomaly check."""
    metrics = materialize_and_clean_shuffles(
        add_quality_metrics(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text"),
        "counts",
    )
    scored = QualityFilter.fit(metrics, read_table(spark, data_dir, "labels")).judge(
        metrics
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")


def build_tiered_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to sources in code-point order, nulls last. The window has one row per source."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


JOBS = (
    toxicity_scores,
    url_verdicts,
    quality_verdicts,
    importance_sample,
    exact_copies,
    near_copies,
    repeated_passages,
    source_mix,
    token_digests,
    shard_layout,
)
