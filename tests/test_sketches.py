"""Test that approximate jobs stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.brute_force import read_rows
from tests.rows import collect_multiset, list_data_files, values
from wayledger.events.sketches import HEAVY_HITTER_COLUMNS, LAG_QUANTILES
from wayledger.plans.monitoring import jobs


@pytest.fixture(scope="module", params=["large_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def deliveries(data_dir) -> list[dict]:
    return read_rows(data_dir, "bi_events")


def test_lag_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, deliveries
):
    lags_by_group = defaultdict(list)
    for row in deliveries:
        if row["received_at"]:
            for day in (row["occurred_at"].date(), None):
                lag = (row["received_at"] - row["occurred_at"]) // timedelta(
                    milliseconds=1
                )
                lags_by_group[row["source_service"], day].append(lag)

    results = values(jobs.service_lag_quantiles_approx(spark, data_dir))
    assert len(results) == len(lags_by_group)
    for service, day, count, *quantiles in results:
        lags = sorted(lags_by_group[service, day])
        assert count == len(lags) and quantiles == sorted(quantiles)
        for probability, lag in zip(LAG_QUANTILES.values(), quantiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir, deliveries):
    rows_by_period = defaultdict(list)
    for row in deliveries:
        if row["environment"] == "prod":
            day = row["occurred_at"].date()
            for period in {
                "day": day,
                "week": day - timedelta(day.weekday()),
                "month": day.replace(day=1),
            }.items():
                rows_by_period[period].append(row)

    results = values(jobs.active_travelers_approx(spark, data_dir))
    assert len(results) == len(rows_by_period)
    for grain, period_start, count, *estimates in results:
        assert count == len(rows_by_period[grain, period_start])
        for column, estimate in zip(("subject_user_id", "correlation_id"), estimates):
            exact_count = len(
                {row[column] for row in rows_by_period[grain, period_start]} - {None}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_incremental_refresh_preserves_older_sketches(spark, messy_dir, folder):
    full_result = collect_multiset(
        jobs.active_travelers_approx(spark, messy_dir, folder)
    )
    files_before = list_data_files(f"{folder}/daily_activity")
    assert (
        collect_multiset(
            jobs.active_travelers_approx(
                spark, messy_dir, folder, refresh_from=date(2026, 7, 1)
            )
        )
        == full_result
    )
    assert (
        files_before & list_data_files(f"{folder}/daily_activity")
        == {name for name in files_before if "=2026-06" in name}
        != set()
    )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(
    spark, data_dir, deliveries
):
    total = len(deliveries)
    exact_counts = Counter(
        (key, row[key])
        for row in deliveries
        for key in HEAVY_HITTER_COLUMNS
        if row[key] is not None
    )
    results = values(jobs.heavy_subjects_approx(spark, data_dir))
    assert {row[:2] for row in results} >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    assert len({row[:2] for row in results}) == len(results)
    for column, value, estimate, total_rows in results:
        assert exact_counts[column, value] >= 0.0025 * total
        assert abs(estimate - exact_counts[column, value]) <= 0.0025 * total
        assert total_rows == total
