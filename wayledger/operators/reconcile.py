"""Reconciliation of derived state against a system of record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from wayledger.functions.values import replace_values


def reconcile_states(
    log_df: DataFrame, source_df: DataFrame, key: str, synonyms: Mapping[str, str]
) -> DataFrame:
    """Full outer join the log and source states on `key` and add an `outcome` column.

    `log_df` has `log_status` and `source_df` has `source_status`, each with one row per key. The outcome is
    missing_in_log, missing_in_source, match or mismatch. Statuses on both sides are normalized with
    `synonyms` before comparison, and a null status never matches.
    """
    joined = log_df.withColumn("_in_log", lit(True)).join(
        source_df.withColumn("_in_source", lit(True)), key, "full"
    )
    is_match = replace_values(col("log_status"), synonyms) == replace_values(
        col("source_status"), synonyms
    )
    outcome = (
        when(isnull("_in_log"), "missing_in_log")
        .when(isnull("_in_source"), "missing_in_source")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    return joined.withColumn("outcome", outcome).drop("_in_log", "_in_source")
