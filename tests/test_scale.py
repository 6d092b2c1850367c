"""Test physical plan properties that checking results on small datasets cannot verify."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    length,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.rows import values
from wayledger.operators.joins import lookup_join
from wayledger.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from wayledger.plans.catalog import JOBS
from wayledger.sources.tables import DatePartitionedTable

ROWS = 60_000


@pytest.fixture
def skewed(spark, set_setting):
    """Disable auto-broadcast and return a DataFrame where a third of the rows share one key and sort value."""
    set_setting("spark.sql.shuffle.partitions", 32)
    set_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(ROWS, numPartitions=16).select(
        "id", key.alias("key"), length(key).alias("instant")
    )


def largest_task_share(df) -> float:
    partitioned_pdf = df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    return partitioned_pdf["task"].value_counts().max() / ROWS


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_window_distributes_hot_key_across_tasks(skewed, set_setting):
    set_setting(SLICE_ROWS_SETTING, 500)
    numbered_df = OrderedGroups(skewed, ["key"], ["instant", "id"]).number(skewed, "n")
    assert largest_task_share(numbered_df) < 0.1
    assert numbered_df.where("key = 'hot' AND n != id / 3 + 1").isEmpty()


def test_lookup_join_to_aggregate_distributes_hot_key_across_tasks(skewed, set_setting):
    set_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    key_counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(key_counts_df, "key", "left")) > 0.33
    assert largest_task_share(lookup_join(skewed, key_counts_df, ["key"])) < 0.1


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, skewed, set_setting, folder
):
    set_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = skewed.withColumn(
        "day", date_from_unix_date((col("key") == "hot").cast("int"))
    )
    table = DatePartitionedTable(spark, folder, df.schema, "day")
    table.replace(df)
    assert (
        max(values(table.read().groupBy("_metadata.file_path").count(), "count"))
        < 0.1 * ROWS
    )


def test_date_filter_prunes_partitions(spark, folder, capsys):
    df = spark.range(3).withColumn(
        "day", date_from_unix_date(nullif(col("id").cast("int"), lit(2)))
    )
    table = DatePartitionedTable(spark, folder, df.schema, "day")
    table.replace(df)
    filtered_df = table.read().where(table.on_days([None, "1970-01-01"]))
    assert "PartitionFilters" in get_query_plan(filtered_df, capsys)
    assert sorted(values(filtered_df, "id")) == [0, 2]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    {
        "event_arrival_lag": 0,
        "event_dedup": 1,
        "entity_current_state": 2,
        "status_chain_gaps": 2,
        "journey_timeline": 2,
        "stg_reservations_scd2": 2,
        "snapshot_days_in_status": 2,
        "payment_metrics_by_time": 3,
    }.items(),
)
def test_core_jobs_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, job, shuffles
):
    plan = get_query_plan(JOBS[job](spark, sample_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    ["entity_current_state", "status_chain_gaps", "transition_rates", "journey_funnel"],
)
def test_lifecycle_jobs_push_down_filters_and_prune_payload_column(
    spark, sample_dir, capsys, job
):
    plan = get_query_plan(JOBS[job](spark, sample_dir), capsys)
    assert "EqualTo(environment,prod)" in re.search("PushedFilters: .*", plan)[0]
    assert "payload" not in re.search("ReadSchema: .*", plan)[0]
