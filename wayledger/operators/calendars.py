"""Daily time series. Windows have one row per key and day, so the date range bounds each partition's size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence, when


def fill_missing_days(
    counts: DataFrame, key: Sequence[str], day_col: str, last_day: Column
) -> DataFrame:
    """Zero-fill gaps in each key's daily `counts`, from that key's first day through `last_day`."""
    next_day = lead(day_col).over(Window.partitionBy(*key).orderBy(day_col))
    spans = counts.withColumn("_until", coalesce(date_sub(next_day, 1), last_day))
    days = spans.withColumn("_day", explode(sequence(day_col, "_until")))
    measures = [name for name in counts.columns if name not in (*key, day_col)]
    filled = [
        when(col("_day") == col(day_col), col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return days.select(*key, col("_day").alias(day_col), *filled)
