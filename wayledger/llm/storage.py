"""Materialization of intermediate results for steps with corpus-sized shuffles."""

from pyspark.sql import DataFrame

from wayledger.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared checkpoint directory, read it back, and delete its upstream shuffle files.

    Spark would otherwise keep those files until garbage collection, so disk usage would accumulate across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
