"""Test operators against brute-force implementations on random data with a skewed key."""

import datetime as dt
import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cohortloom.operators import joins, panels, ranking, summaries
from cohortloom.operators.asof import asof_join
from cohortloom.operators.components import connected_components
from cohortloom.operators.deliveries import split_delivery_batches
from cohortloom.operators.medians import aggregate_with_median
from cohortloom.plans.subjects.linkage import link_subjects
from tests.builders import ids, table
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("large_key_rows", [3, 1_000_000])
def test_outer_join_fans_out_and_pads_nulls_with_or_without_salting(
    spark, rng, large_key_rows
):
    sides = [
        [("big", "copy")] * 9 + [("left only", str(n)) for n in range(5)],
        [("big", "x"), ("big", None)] + [("second big", str(n)) for n in range(12)],
        [("second big", "y"), ("last only", "z")],
    ]
    sides = [
        side + [(str(rng.randrange(8)), str(n)) for n in range(8)] for side in sides
    ]
    expected = [
        (empi, *values)
        for empi in {empi for side in sides for empi, _ in side}
        for values in itertools.product(
            *([value for key, value in side if key == empi] or [None] for side in sides)
        )
    ]
    dfs = [
        table(spark, f"empi string, v{index} string", side)
        for index, side in enumerate(sides)
    ]
    assert_rows_equal(joins.outer_join_subjects(dfs, large_key_rows), expected)


def test_salted_join_keeps_null_keys_as_unmatched_rows(spark):
    left_df = table(
        spark,
        "empi string, a int",
        [(empi, n) for n in range(9) for empi in (None, "big")] + [("1", 0)],
    )
    right_df = table(spark, "empi string, b int", [(None, 1), ("big", 2), ("1", 3)])
    assert_rows_equal(
        joins.outer_join_subjects([left_df, right_df], large_key_rows=3),
        left_df.join(right_df, "empi", "full"),
    )


def test_event_joins(spark):
    events_df = table(
        spark, "empi string, n int", [("1", 1), ("1", 1), ("01", 2), ("3", 3)]
    )
    cohort_df = table(
        spark, "empi string, name string", [("1", "a"), ("1", "b"), ("2", "c")]
    )
    assert collect_sorted_rows(joins.semi_join(events_df, cohort_df)) == [
        ("1", 1),
        ("1", 1),
    ]
    assert joins.semi_join(events_df, ids(spark)).isEmpty()
    assert_rows_equal(
        joins.join_details(events_df, cohort_df, how="full"),
        events_df.join(cohort_df, "empi", "full"),
    )
    assert_rows_equal(
        joins.cohort_left_join(cohort_df, events_df),
        cohort_df.join(events_df, "empi", "left"),
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_rows_equal(
            joins.join_details(events_df, cohort_df, how=how),
            events_df.join(cohort_df, "empi", how),
        )
    for how, (left_df, right_df) in itertools.product(
        ["left", "inner"],
        [(events_df, cohort_df), (cohort_df, events_df.union(events_df))],
    ):
        assert_rows_equal(
            joins.skew_join([left_df, right_df], ["empi"], how, large_key_rows=1),
            left_df.join(right_df, "empi", how),
        )


def test_outer_join_handles_many_skewed_keys(spark):
    left_df = spark.range(60_000).selectExpr("string(id % 20000) AS empi", "id AS a")
    right_df = spark.range(10_000, 50_000).selectExpr(
        "string(id DIV 2) AS empi", "id AS b"
    )
    agg_exprs = "count(*)", "sum(a)", "sum(b)", "sum(a * b)"
    joined_df = joins.outer_join_subjects([left_df, right_df], large_key_rows=2)
    assert_rows_equal(
        joined_df.selectExpr(*agg_exprs),
        left_df.join(right_df, "empi", "full").selectExpr(*agg_exprs),
    )


def test_max_row_per_key_prefers_non_null_dates_and_breaks_ties_by_name(spark):
    rows = [
        ("1", None, "z"),
        ("1", 5, "a"),
        ("1", 5, "é"),
        ("1", 5, None),
        ("2", None, "a"),
        ("2", None, "B"),
    ]
    df = table(spark, "empi string, day int, name string", rows)
    assert collect_sorted_rows(
        ranking.get_max_row_per_key(df, ["empi"], ["day", "name"])
    ) == [("1", 5, "é"), ("2", None, "a")]


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df = table(
        spark, "g string, n int", [("big", n) for n in range(100)] + [("small", 1)]
    )
    top_df = ranking.get_top_n_per_group(df, ["g"], [desc("n")], 3, "rank")
    assert_rows_equal(
        top_df, [("big", 99, 1), ("big", 98, 2), ("big", 97, 3), ("small", 1, 1)]
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(9000).select("id", (col("id") < 10).alias("small"))
    numbered_rows = collect_sorted_rows(
        ranking.number_within_group(df, ["small"], "id", "n")
    )
    for group_key, size in ((True, 10), (False, 8990)):
        assert sorted(
            n for _, is_small, n in numbered_rows if is_small == group_key
        ) == list(range(1, size + 1))
    assert (
        collect_sorted_rows(
            ranking.number_within_group(df.repartition(3), ["small"], "id", "n")
        )
        == numbered_rows
    )


def test_ranks_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = ranking.rank_within_group(
        spark.range(900).withColumn("small", col("id") < 10),
        ["small"],
        [desc("id")],
        "n",
    )
    assert_rows_equal(
        ranked_df,
        [
            (row_id, row_id < 10, (10 if row_id < 10 else 900) - row_id)
            for row_id in range(900)
        ],
    )


@pytest.mark.parametrize("max_values", [4, 1_000_000])
def test_medians_are_exact_for_groups_above_and_below_max_values(
    spark, rng, max_values
):
    groups = {
        "odd": [rng.gauss(100, 20) for _ in range(501)],
        "even": [rng.gauss(0, 1) for _ in range(500)],
        "tight with outliers": [1 + rng.random() * 1e-9 for _ in range(200)]
        + [-1.7e308, 1.7e308, 3.0],
        "mostly one value": [7.0] * 300 + [rng.random() for _ in range(40)],
        "two halves": [1.0] * 50 + [2.0] * 50,
        "all equal": [3.0] * 20,
        "tiny numbers": [0.0, 5e-324, 1e-323] * 3,
        "with nulls": [20.0, 22.0, 27.0, None],
        "only nulls": [None] * 9,
        None: [float(n) for n in range(10)] + [None],
    }
    df = table(
        spark,
        "g string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    actual = aggregate_with_median(
        df, ["g"], "x", [count("*"), F.max("x")], max_values=max_values
    ).collect()

    assert len(actual) == len(groups)
    for name, size, group_max, median in actual:
        values = [x for x in groups[name] if x is not None]
        assert (size, group_max) == (len(groups[name]), max(values, default=None))
        assert median == (
            pytest.approx(statistics.median(values), rel=1e-15, abs=0)
            if values
            else None
        )


def test_asof_join(spark, rng):
    def random_empi():
        return rng.choice(["big"] * 3 + ["1", "2", "3"])

    def random_timestamp():
        return rng.choice(
            [
                None,
                *[dt.datetime(2018, 1, 1) + dt.timedelta(hours=7 * rng.randrange(40))]
                * 9,
            ]
        )

    rows = [(random_empi(), random_timestamp(), n % 5) for n in range(300)] + [
        ("no events", dt.datetime(2019, 1, 1), 0)
    ]
    events = [
        (random_empi(), random_timestamp(), rng.choice([None, "a", "b"]))
        for _ in range(60)
    ]

    def get_latest_event(empi, as_of):
        candidates = [
            event[1:]
            for event in events
            if event[0] == empi and as_of and event[1] and event[1] <= as_of
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or ""),
            default=(None, None),
        )

    joined_df = asof_join(
        table(spark, "empi string, at timestamp_ntz, n int", rows),
        "at",
        table(spark, "empi string, visit_at timestamp_ntz, number string", events),
        "visit_at",
    )
    assert_rows_equal(joined_df, [(*row, *get_latest_event(*row[:2])) for row in rows])


def test_connected_components_on_path_star_and_cycle_graphs(spark, rng):
    nodes = rng.sample(range(1000), 400)
    path = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle + cycle[:2]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_links_subjects_only_on_valid_mrns(chart):
    crosswalk_rows = [("9", "1, 2"), ("10", "\t2 ,3"), ("8", "4"), ("8", "3")]
    crosswalk_rows += [("7", "01,"), ("6", "UNKNOWN"), ("5", "UNKNOWN")]
    for empi, mrn in [*crosswalk_rows, *crosswalk_rows, ("4", None)]:
        chart.add("crosswalk", empi, hospital_mrn=mrn)
    expected = [(empi, "10", 3) for empi in ("8", "9", "10")] + [
        (empi, empi, 1) for empi in "4567"
    ]
    assert_rows_equal(link_subjects(chart["crosswalk"]), expected)


def test_densify_periods_and_cumulative_max(spark):
    histories = {
        "a": {2: 1.0, 4: 0.0, 5: 1.5, 7: 2.0, 8: 1.0},
        "late": {12: 2.0, 14: 1.0},
        "ends": {1: 0.0, 10: 1.0},
    }
    rows = [
        (empi, period, status)
        for empi, statuses in histories.items()
        for period, status in statuses.items()
    ]
    dense_df = panels.densify_periods(
        table(spark, "empi string, period int, status double", rows)
    )
    expected = [
        (
            empi,
            period,
            statuses.get(period),
            max((s for p, s in statuses.items() if p <= period), default=None),
        )
        for empi, statuses in histories.items()
        for period in {*range(1, 11), *statuses}
    ]
    assert_rows_equal(
        dense_df.withColumn("carried", panels.cumulative_max("status")), expected
    )


def test_pivot_and_unpivot_keep_empty_periods(spark):
    panel_df = table(
        spark,
        "empi string, period int, x double",
        [("1", 1, 5.0), ("1", 10, 6.0), ("2", 11, 7.0)],
    )
    wide_df = panels.pivot_periods(panel_df, {"x": "period_{}"}, [1, 2, 10])
    assert collect_sorted_rows(wide_df) == [
        ("1", 5.0, None, 6.0),
        ("2", None, None, None),
    ]
    long_df = panels.unpivot_periods(
        wide_df.filter("empi = '1'"), wide_df.columns[1:], "x"
    )
    assert collect_sorted_rows(long_df) == [
        ("1", 1, 5.0),
        ("1", 2, None),
        ("1", 10, 6.0),
    ]


def test_sort_panel_orders_ids_lexicographically(spark):
    panel_df = table(
        spark, "empi string, period int", [("9", 1), ("10", 10), ("10", 2), ("09", 3)]
    )
    assert [tuple(row) for row in panels.sort_panel(panel_df).collect()] == [
        ("09", 3),
        ("10", 2),
        ("10", 10),
        ("9", 1),
    ]


def test_period_stats_count_includes_null_values(spark):
    day = dt.datetime(2005, 1, 1)
    rows = [("1", day, x) for x in (20.0, 22.0, 27.0, None)] + [("2", day, 1.0)]
    stats_df = summaries.period_stats(
        table(spark, "empi string, at timestamp_ntz, x double", rows), "at", "x"
    )
    assert_rows_equal(
        stats_df,
        [("1", 3, 4, 23.0, 13**0.5, 20.0, 27.0), ("2", 3, 1, 1.0, None, 1.0, 1.0)],
    )


def test_code_counts_keep_periods_with_only_null_codes(spark):
    panel_df = table(
        spark, "period int, status int", [(1, None), (2, 2), (2, 2), (3, 1)]
    )
    by_code = [(2.0, None, 2), (1.0, None, 1)]
    by_period = [(None, 1, 0), (None, 2, 2), (None, 3, 1)]
    assert_rows_equal(
        summaries.count_codes(panel_df, ["status"]).drop("measure"), by_code + by_period
    )


@pytest.mark.parametrize("years", [[], [2001, 2001], [2001, 2001, 2002, 2010, 2020]])
def test_batching_preserves_order_and_never_splits_a_delivery(spark, years):
    df = table(
        spark,
        "delivered_at timestamp_ntz",
        [(dt.datetime(year, 1, 1),) for year in years],
    )
    batches = [
        [delivered_at.year for delivered_at, in collect_sorted_rows(batch)]
        for batch in split_delivery_batches(df, 3)
    ]
    assert sum(batches, []) == years
    assert (
        max(
            Counter(year for batch in batches for year in set(batch)).values(),
            default=1,
        )
        == 1
    )
