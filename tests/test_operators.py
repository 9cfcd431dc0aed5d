"""Compare the generic operators with brute-force implementations on random data skewed towards one key."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.frames import create_local_df
from kerbside.functions.times import DAY, HOUR, period_index
from kerbside.operators.history import versions
from kerbside.operators.intervals import (
    find_coverage_transitions,
    merge_spans_by_day,
    explode_range,
    with_events_before,
)
from kerbside.operators.matching import change_type, diff_tables, filter_by_keys
from kerbside.operators.quantiles import median_of_counts
from kerbside.operators.ranking import latest_per_key, top_per_group
from kerbside.operators.reshape import pivot_attributes
from kerbside.operators.sequences import (
    IS_COPY,
    SLICE,
    Timeline,
    balanced_timeline,
    slice_with_overlap,
)
from tests.support.compare import rows_of
from tests.support.rows import minutes

KEYS = ["hot", "hot", "hot", "other", None]


@pytest.fixture(params=[1, 2])
def chance(request):
    return random.Random(request.param)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return {key: sorted(values) for key, values in groups.items()}


def random_events(rng):
    return [
        (rng.choice(KEYS), second, rng.randint(-5, 5))
        for second in rng.sample(range(-DAY, 9 * DAY), 60)
    ]


def random_hourly_spans(rng):
    starts = [rng.randrange(100) for _ in range(30)]
    return [
        (rng.choice(KEYS[:4]), start * HOUR, (start + rng.choice([1, 1, 2, 30])) * HOUR)
        for start in starts
    ]


@pytest.mark.parametrize("slicing", ["by day", "by size"])
def test_timeline_window_functions_cross_slice_boundaries(spark, chance, slicing):
    rows = random_events(chance)
    df = create_local_df(spark, "key string, second bigint, value bigint", rows)
    timeline = Timeline(["key"], ["second"], period_index("second", DAY))
    if slicing == "by size":
        df, timeline = balanced_timeline(df, ["key"], ["second"], slices=7)

    def collect_by_second(result_df, col_name):
        return dict(result_df.select("second", col_name).collect())

    previous_values = collect_by_second(
        timeline.with_previous(df, "value"), "previous.value"
    )
    next_values = collect_by_second(timeline.with_next(df, "value"), "next.value")
    running_sums = collect_by_second(
        timeline.with_running_sum(df, "total", F.col("value")), "total"
    )
    running_maxes = collect_by_second(
        timeline.with_running_max(df, "peak", F.col("value")), "peak"
    )
    for sorted_events in group_by_key(rows).values():
        seconds, values = zip(*sorted_events, strict=True)
        assert [previous_values[second] for second in seconds] == [None, *values[:-1]]
        assert [next_values[second] for second in seconds] == [*values[1:], None]
        assert [running_sums[second] for second in seconds] == [
            sum(values[: n + 1]) for n in range(len(values))
        ]
        assert [running_maxes[second] for second in seconds] == [
            max(values[: n + 1]) for n in range(len(values))
        ]


def test_overlapping_slices_include_all_rows_in_window_range(spark, chance):
    rows = random_events(chance)
    df = create_local_df(spark, "key string, second bigint, value bigint", rows)
    window = (
        Window.partitionBy("key", SLICE)
        .orderBy("second")
        .rangeBetween(-2 * DAY, 5 * HOUR)
    )
    counts_df = slice_with_overlap(df, "second", DAY, 2 * DAY, 5 * HOUR).withColumn(
        "near", F.count("*").over(window)
    )
    assert rows_of(counts_df.filter(~F.col(IS_COPY)), "second", "near") == sorted(
        (
            second,
            sum(
                other_key == key and -2 * DAY <= other_second - second <= 5 * HOUR
                for other_key, other_second, _ in rows
            ),
        )
        for key, second, _ in rows
    )


def test_merged_spans_and_transitions_match_covered_hours(spark, chance):
    spans = random_hourly_spans(chance)
    covered_hours = {
        (key, hour)
        for key, start, end in spans
        for hour in range(start // HOUR, end // HOUR)
    }
    df = create_local_df(spark, "key string, start bigint, end bigint", spans)

    expected_spans = []
    for (key, *_), run in groupby(
        enumerate(sorted(covered_hours)),
        lambda x: (x[1][0], x[1][1] // 24, x[1][1] - x[0]),
    ):
        hours = [hour for _, (_, hour) in run]
        expected_spans.append((key, hours[0] * HOUR, (hours[-1] + 1) * HOUR))
    assert (
        rows_of(merge_spans_by_day(df, ["key"]), "key", "start", "end")
        == expected_spans
    )

    start_events = [
        (key, hour * HOUR, 1)
        for key, hour in covered_hours
        if (key, hour - 1) not in covered_hours
    ]
    end_events = [
        (key, (hour + 1) * HOUR, -1)
        for key, hour in covered_hours
        if (key, hour + 1) not in covered_hours
    ]
    assert rows_of(find_coverage_transitions(df, ["key"])) == sorted(
        start_events + end_events
    )


def test_with_events_before_excludes_events_in_same_second(spark, chance):
    events, queries = (
        [(key, start) for key, start, _ in random_hourly_spans(chance)]
        for _ in range(2)
    )
    dfs = (
        create_local_df(spark, "key string, second bigint", rows)
        for rows in (queries, events)
    )
    assert rows_of(with_events_before(*dfs, ["key"])) == sorted(
        (
            key,
            second,
            sum(
                event_key == key and event_second < second
                for event_key, event_second in events
            ),
        )
        for key, second in queries
    )


def test_explode_range_returns_all_values_of_large_range(spark):
    exploded_df = explode_range(spark.range(1), F.lit(-3), F.lit(10_000), "n")
    assert [n for (n,) in rows_of(exploded_df, "n")] == list(range(-3, 10_001))


def test_median_of_counts_is_exact(spark, chance):
    values = [
        (chance.choice(KEYS), chance.choice([0, 1, 5, 2**20, 2**21 + 1, -(2**40)]))
        for _ in range(40)
    ]
    counts = [(*value, count) for value, count in Counter(values).items()]
    histogram_df = create_local_df(
        spark, "key string, value bigint, count bigint", counts
    )
    expected = {
        key: median(value for (value,) in group)
        for key, group in group_by_key(values).items()
    }
    assert dict(median_of_counts(histogram_df, ["key"]).collect()) == expected


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        (None, 5, None),
        (None, 5, "b"),
        ("c", None, "x"),
        ("c", 0, "a"),
    ]
    df = create_local_df(spark, "key string, time int, value string", rows)
    assert rows_of(latest_per_key(df, ["key"], ["time", "value"])) == [
        (None, 5, "b"),
        ("a", 2, None),
        ("c", 0, "a"),
    ]


def test_top_per_group_ranks_rows_within_each_group(spark):
    df = spark.range(7).selectExpr("id", "id = 3 AS lone")
    top_df = top_per_group(df, ["lone"], [F.desc("id")], 2)
    assert rows_of(top_df, "lone", "rank_no", "id") == [
        (False, 1, 6),
        (False, 2, 5),
        (True, 1, 3),
    ]


def test_pivot_attributes_matches_explode_and_group_by(spark, chance):
    def make_random_attribute():
        key, value, part = (
            chance.choice(options)
            for options in (["a", "b", "A", None], "19x", ["p", "p", "q", None])
        )
        if chance.random() < 0.1:
            return None
        return {"key": key, "value": chance.choice([value, value, None]), "part": part}

    attribute_lists = [
        None,
        *(
            [make_random_attribute() for _ in range(chance.randrange(5))]
            for _ in range(400)
        ),
    ]
    expected = {}
    for row_id, items in enumerate(attribute_lists):
        for item in filter(None, items or []):
            values = expected.setdefault((row_id, item["part"]), {"a": None, "b": None})
            if item["key"] in values and item["value"]:
                values[item["key"]] = max(values[item["key"]] or "", item["value"])

    df = create_local_df(
        spark,
        "n int, items array<struct<key string, value string, part string>>",
        enumerate(attribute_lists),
    )
    pivoted_df = pivot_attributes(
        df, "items", {"a": "first", "b": "second"}, per="part"
    )
    assert Counter(rows_of(pivoted_df)) == Counter(
        (*group, *values.values()) for group, values in expected.items()
    )


def test_table_comparisons_use_null_safe_keys(spark):
    old_df = create_local_df(
        spark, "key string, value int", [(None, 1), ("gone", None), ("same", None)]
    )
    new_df = create_local_df(
        spark, "key string, value int", [(None, None), ("new", None), ("same", None)]
    )
    changes_df = diff_tables(old_df, new_df, ["key"]).select("key", change_type())
    assert rows_of(changes_df) == [
        (None, "update"),
        ("gone", "delete"),
        ("new", "insert"),
    ]
    assert rows_of(filter_by_keys(old_df, new_df, ["key"])) == [
        (None, 1),
        ("same", None),
    ]


def test_versions_are_contiguous_and_reverted_values_start_new_version(spark):
    values = [None, None, "A", "A", "B", "A"]
    observations = [
        ("k", minutes(1000 * n), value) for n, value in enumerate(values)
    ] + [("k", minutes(4000), "A")]
    df = create_local_df(
        spark, "key string, at timestamp_ntz, value string", observations
    )
    history_df = versions(df, ["key"], "at", ["value"])
    spans = pairwise([minutes(0), minutes(2000), minutes(4000), minutes(5000), None])
    assert rows_of(history_df) == [
        ("k", version, value, start, end, end is None)
        for version, value, (start, end) in zip(
            (1, 2, 3, 4), (None, "A", "B", "A"), spans, strict=True
        )
    ]
