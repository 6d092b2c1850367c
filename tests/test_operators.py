"""Test generic operators against brute-force results on skewed data, where a third of the rows share one key."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, nullif, struct

from tests.brute_force import find_connected_components
from tests.rows import at, collect_multiset, collect_by_key, day, make_df, values
from wayledger.operators import ordered
from wayledger.operators.calendars import fill_missing_days
from wayledger.operators.graphs import connected_components, find_roots
from wayledger.operators.joins import (
    count_in_trailing_window,
    join_earliest_after,
    join_latest_before,
    lookup_join,
    bloom_prefilter,
)
from wayledger.operators.latest import first_per_key, last_per_key
from wayledger.operators.percentiles import exact_percentiles
from wayledger.operators.reconcile import reconcile_states

KEYS = ["hot", "hot", "a", "b", "", None]


def make_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    timestamps = [
        None,
        *(
            at(hours=12 * n, microseconds=offset)
            for n in range(6)
            for offset in (-1, 0, 1)
        ),
    ]
    return [
        (f"{seed}-{n}", rng.choice(KEYS), rng.choice(timestamps)) for n in range(count)
    ]


def test_first_and_last_per_key_sort_nulls_first_and_break_ties_by_content(spark):
    df = make_df(
        spark,
        "key string, note string, rank int",
        [("k", "z", None), ("k", "a", 2), ("k", "b", 2)],
    )
    assert values(first_per_key(df, ["key"], ["rank"])) == [("k", "z", None)]
    assert values(last_per_key(df, ["key"], ["rank"])) == [("k", "b", 2)]


@pytest.mark.parametrize("slice_rows", [1, 7, 40])
def test_sliced_scans_match_window_functions(spark, set_setting, slice_rows):
    set_setting(ordered.SLICE_ROWS_SETTING, slice_rows)
    df = make_df(
        spark, "id string, key string, at timestamp", make_timestamped_rows(1, 400)
    )
    df = df.withColumn("amount", nullif(F.hash("id") % 5, lit(0)))
    groups = ordered.OrderedGroups(
        df.filter(F.hash("id") % 3 != 0), ["key"], ["at", "id"]
    )
    amount = col("amount")
    pair = struct("id", "amount")
    sliced_df = groups.annotate(
        df,
        before=ordered.lag_scan(pair),
        after=ordered.lead_scan(pair),
        total=ordered.sum_before(amount),
        most=ordered.max_before(amount),
        least=ordered.min_before(amount),
    )

    window = Window.partitionBy("key").orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag(pair).over(window),
        lead(pair).over(window),
        coalesce(F.sum(amount).over(preceding_window), lit(0)),
        F.max(amount).over(preceding_window),
        F.min(amount).over(preceding_window),
    )
    assert sorted(sliced_df.collect()) == sorted(expected_df.collect())


@pytest.mark.usefixtures("any_slicing")
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_joins_match_brute_force(spark, inclusive):
    left_rows = make_timestamped_rows(2, 120)
    right_rows = make_timestamped_rows(3, 90)
    left_df = make_df(spark, "id string, key string, at timestamp", left_rows)
    right_df = make_df(spark, "match string, key string, seen timestamp", right_rows)

    def find_nearest(agg_fn, compare, key, ts):
        candidates = [
            (t, match_id)
            for match_id, k, t in right_rows
            if None not in (k, t, ts) and k == key
        ]
        matches = [
            (t, match_id)
            for t, match_id in candidates
            if compare(t, ts) or (inclusive and t == ts)
        ]
        return agg_fn(matches)[1] if matches else None

    before_df = join_latest_before(left_df, right_df, "key", "at", "seen", inclusive)
    after_df = join_earliest_after(left_df, right_df, "key", "at", "seen", inclusive)
    assert collect_by_key(before_df, "id", "match") == {
        i: find_nearest(max, lambda a, b: a < b, k, t) for i, k, t in left_rows
    }
    assert collect_by_key(after_df, "id", "match") == {
        i: find_nearest(min, lambda a, b: a > b, k, t) for i, k, t in left_rows
    }


@pytest.mark.usefixtures("any_slicing")
def test_trailing_window_count(spark):
    left_rows = make_timestamped_rows(4, 120)
    right_rows = make_timestamped_rows(5, 90)
    lookback = timedelta(hours=24)
    left_df, right_df = (
        make_df(spark, "id string, key string, at timestamp", rows)
        for rows in (left_rows, right_rows)
    )
    expected = {
        row_id: sum(
            None not in (k, t, ts) and k == key and ts - lookback <= t < ts
            for _, k, t in right_rows
        )
        for row_id, key, ts in left_rows
    }
    assert (
        collect_by_key(
            count_in_trailing_window(
                left_df, right_df, "key", "at", "at", lookback, "n"
            ),
            "id",
            "n",
        )
        == expected
    )


def test_lookup_join_keeps_all_rows_and_never_matches_null_keys(spark):
    df = make_df(spark, "n int, key string", [(1, "a"), (1, "a"), (2, None), (3, "b")])
    lookup_df = make_df(
        spark, "key string, found string", [("a", "yes"), (None, "never")]
    )
    assert collect_multiset(lookup_join(df, lookup_df, ["key"])) == {
        (1, "a", "yes"): 2,
        (2, None, None): 1,
        (3, "b", None): 1,
    }


@pytest.mark.parametrize(("words", "most_passed"), [(1, 10_000), (1024, 550)])
def test_bloom_prefilter_has_no_false_negatives(spark, words, most_passed):
    passed_ids = values(
        bloom_prefilter(spark.range(10_000), spark.range(0, 10_000, 25), ["id"], words)
    )
    assert set(range(0, 10_000, 25)) <= set(passed_ids)
    assert len(set(passed_ids)) == len(passed_ids) <= most_passed


@pytest.mark.usefixtures("any_slicing")
def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice(KEYS), rng.choice([None, 5, 5, rng.randrange(-50, 1000)]))
        for _ in range(300)
    ]
    df = make_df(
        spark, "key string, value long", [*rows, ("single", 3), ("void", None)]
    )
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    report_df = exact_percentiles(
        df, ["key"], col("value"), quantiles, size=(F.sum, lit(1))
    )

    actual = collect_by_key(report_df, "key", *quantiles, "size")
    assert actual.pop("single") == (3, 3, 3, 3, 1)
    assert actual.pop("void") == (None, None, None, None, 1)
    for key, (*percentiles, size) in actual.items():
        group_values = [value for k, value in rows if k == key]
        assert percentiles == pytest.approx(
            np.quantile(
                [v for v in group_values if v is not None], list(quantiles.values())
            )
        )
        assert size == len(group_values)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(f"path{n:03}", f"path{n + 1:03}") for n in range(200)]
    edges += [("hub", f"leaf{n}") for n in range(200)]
    edges += [(f"n{rng.randrange(150)}", f"m{rng.randrange(150)}") for _ in range(140)]
    edges_df = make_df(
        spark,
        "node string, neighbor string",
        [*edges, *edges[:9], ("loop", "loop"), ("hub", None)],
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_by_key(
        connected_components(edges_df), "node", "component"
    ).items():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain_edges = [(f"n{n}", f"n{n - 1}", 1) for n in range(1, 301)]
    other_edges = [
        ("branch", "n150", 5),
        ("x", "y", 1),
        ("y", "x", 1),
        ("into cycle", "x", 1),
    ]
    roots_df = find_roots(
        make_df(
            spark,
            "node string, parent string, distance long",
            chain_edges + other_edges,
        )
    )
    expected = {f"n{n}": ("n0", n) for n in range(1, 301)} | {"branch": ("n0", 155)}
    assert collect_by_key(roots_df, "node", "root", "distance") == expected


def test_missing_days_are_zero_filled_from_first_day_per_key(spark):
    counts_df = make_df(
        spark,
        "key string, day date, n long",
        [("a", day(0), 4), ("a", day(2), 1), (None, day(3), 9)],
    )
    filled_df = fill_missing_days(counts_df, ["key"], "day", lit(day(3))).orderBy(
        "key", "day"
    )
    assert values(filled_df, "n") == [9, 4, 0, 1, 0]


def test_reconciliation_outcomes(spark):
    log_df = make_df(
        spark,
        "id int, log_status string",
        [(1, "new"), (2, "done"), (3, "done"), (4, "done")],
    )
    source_df = make_df(
        spark,
        "id int, source_status string",
        [(1, "open"), (2, "Done"), (3, None), (5, None)],
    )
    outcomes = collect_by_key(
        reconcile_states(log_df, source_df, "id", {"new": "open"}), "id", "outcome"
    )
    assert outcomes == {
        1: "match",
        2: "mismatch",
        3: "mismatch",
        4: "missing_in_source",
        5: "missing_in_log",
    }
