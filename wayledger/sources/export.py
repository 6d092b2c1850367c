"""Export a verified copy of the raw layer as date-partitioned Parquet, readable without this library."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wayledger.functions.times import is_within_days, utc_day
from wayledger.operators.unions import labelled_union
from wayledger.schemas import DATE
from wayledger.sources.raw import RawLayer
from wayledger.sources.tables import DatePartitionedTable, publish_table

# Maps each exported table to the column its partition date is derived from.
DATE_COLUMN_BY_TABLE = {
    "bi_events": "occurred_at",
    "raw_payments": "created_at",
    "raw_reservations": "snapshot_date",
}


class ExportMismatchError(RuntimeError):
    """Raised when the row counts read back from an export do not match the source."""


def export_raw_table(
    df: DataFrame,
    date_column: str,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Overwrite a date range in the export at `path` and return source and exported row counts per date.

    Rows with a null date have their own partition, which only an unbounded export writes. Partitions
    no longer present in the source are retained, since the export may be their only remaining copy.
    """
    if df.schema[date_column].dataType == DATE:
        export_date = col(date_column)
        in_range = _in_date_range(col(date_column), start_date, end_date)
    else:
        export_date = utc_day(date_column)
        in_range = is_within_days(date_column, start_date, end_date)
    source_df = df.filter(in_range).withColumn("export_date", export_date)
    export_table = DatePartitionedTable(
        df.sparkSession, path, source_df.schema, "export_date"
    )
    export_table.replace_days(source_df)

    source_counts_df = source_df.groupBy("export_date").agg(
        count("*").alias("source_rows")
    )
    export_counts_df = (
        export_table.read()
        .filter(_in_date_range(col("export_date"), start_date, end_date))
        .groupBy("export_date")
        .agg(
            count("*").alias("exported_rows"),
            count_distinct(df.columns[0]).alias("exported_keys"),
        )
    )
    count_columns = ("source_rows", "exported_rows", "exported_keys")
    combined_df = source_counts_df.unionByName(
        export_counts_df, allowMissingColumns=True
    ).fillna(0, count_columns)
    daily_counts_df = combined_df.groupBy("export_date").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return daily_counts_df.filter(col("source_rows") > 0)


def export_raw_layer(
    raw: RawLayer,
    output_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Export the three raw tables, write a row count manifest, and fail if the counts differ for any date."""
    counts_by_table = {
        name: export_raw_table(
            raw.read(name), date_column, f"{output_dir}/{name}", start_date, end_date
        )
        for name, date_column in DATE_COLUMN_BY_TABLE.items()
    }
    manifest_df = publish_table(
        labelled_union("table_name", counts_by_table), f"{output_dir}/last_run"
    )
    mismatch = manifest_df.filter(col("source_rows") != col("exported_rows")).first()
    if mismatch:
        raise ExportMismatchError(
            f"The export differs from its source: {mismatch.asDict()}"
        )
    return manifest_df


def _in_date_range(
    day: Column, start_date: date | None, end_date: date | None
) -> Column:
    return (day >= start_date if start_date else lit(True)) & (
        day <= end_date if end_date else lit(True)
    )
