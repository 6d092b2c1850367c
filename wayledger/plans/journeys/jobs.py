"""Jobs that analyze traveler journeys from search to payment."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from wayledger.events import journeys
from wayledger.events.stitching import stitch_journeys
from wayledger.plans.inputs import Inputs, LogSource


def journey_timeline(
    spark: SparkSession,
    data_dir: str,
    correlation_id: str | None = None,
    **source: Unpack[LogSource]
) -> DataFrame:
    """Build an ordered, cross-service event timeline per journey, optionally filtered by `correlation_id`."""
    return journeys.journey_timeline(
        Inputs(spark, data_dir, **source).log(), correlation_id
    )


def journey_summary(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Return one row per journey with its traveler, time span and event path."""
    return journeys.summarize_journeys(Inputs(spark, data_dir, **source).log())


def journey_funnel(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Compute journey counts and conversion rates for the search, booking, approval and payment stages."""
    return journeys.journey_funnel(Inputs(spark, data_dir, **source).log())


def journey_funnel_by_company(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Compute the conversion funnel by company and week."""
    inputs = Inputs(spark, data_dir, **source)
    return journeys.compute_weekly_company_funnel(
        inputs.log(), inputs.read("app_users")
    )


def hotel_click_conversion(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Compute each hotel's conversion rate from search result click to booking."""
    inputs = Inputs(spark, data_dir, **source)
    return journeys.compute_hotel_conversion(inputs.log(), inputs.read("hotels"))


def journey_stitching(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Stitch events into complete journeys, even when the correlation id is missing or changes mid-journey."""
    return stitch_journeys(Inputs(spark, data_dir, **source).log())
