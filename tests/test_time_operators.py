"""Test versioning and validity window operators against a day-by-day Python reference."""

import random
from datetime import date

from pyspark.sql.functions import col, desc

from factvintage.operators.as_of import as_of_join
from factvintage.operators.intervals import (
    explode_days,
    explode_month_ends,
    join_overlapping,
    latest_over_time,
    snap_to_month_ends,
    split_at_changes,
)
from factvintage.operators.versioning import (
    collapse_versions,
    mark_anchored_changes,
    build_version_history,
)
from tests.builders import day, make_df, sort_tuples, collect_tuples

REPORT_SCHEMA = "key string, day date, id int, value double"
WINDOW_SCHEMA = "key int, id int, period date, valid_from date, valid_to date"
DAYS = [day(offset) for offset in range(130)]


def random_windows(count=240):
    rng = random.Random(5)
    rows = []
    for row_id in range(count):
        start = rng.choice((30, 31, 59, 60, rng.randrange(100)))
        end = None if rng.random() < 0.2 else day(start + rng.choice((1, 2, 29, 30)))
        rows.append(
            (rng.randrange(16), row_id, day(-rng.randrange(4)), day(start), end)
        )
    return rows


def holds(row, as_of_date):
    return row[3] <= as_of_date and (row[4] is None or as_of_date < row[4])


def make_series(*values):
    return [("k", day(offset), 0, float(value)) for offset, value in enumerate(values)]


def test_versions_use_latest_report_per_day(spark):
    reports = make_df(
        spark,
        REPORT_SCHEMA,
        make_series(0, 0, 50, 50, 0) + [("k", day(2), -1, 7.0)] * 2,
    )
    history = build_version_history(
        reports, ["key"], "day", [desc("id")], tolerance=0.1
    )
    columns = (
        "version_number",
        "value",
        "times_reported",
        "last_confirmed_date",
        "valid_from",
    )
    assert collect_tuples(history, *columns, "valid_to", "is_current") == [
        (1, 0.0, 2, day(1), day(1), day(3), False),
        (2, 50.0, 2, day(3), day(3), day(5), False),
        (3, 0.0, 1, day(4), day(5), None, True),
    ]


def test_only_anchored_versioning_detects_drift_and_ignores_noise(spark):
    reports = make_df(
        spark, REPORT_SCHEMA, make_series(100, 108, 93, 100, 108, 116, 124)
    )
    chained = build_version_history(reports, ["key"], "day", ["id"], tolerance=0.1)
    marked = mark_anchored_changes(reports, ["key"], "day", tolerance=0.1)
    anchored = collapse_versions(marked, ["key"], "day")
    assert collect_tuples(chained, "valid_from", "value") == [
        (day(1), 100.0),
        (day(3), 93.0),
    ]
    assert collect_tuples(anchored, "value", "times_reported") == [
        (100.0, 5),
        (116.0, 2),
    ]


def test_anchored_versioning_handles_long_history(spark):
    values = [1.04**step for step in range(200)] * 250
    anchors = values[:1]
    for value in values:
        if abs(value - anchors[-1]) > 0.1 * max(value, anchors[-1]):
            anchors.append(value)
    marked = mark_anchored_changes(
        make_df(spark, REPORT_SCHEMA, make_series(*values)), ["key"], "day", 0.1
    )
    history = collect_tuples(
        collapse_versions(marked, ["key"], "day"), "version_number", "value"
    )
    assert history == list(enumerate(anchors, 1))


def test_split_windows_preserve_coverage_without_partial_overlaps(spark):
    rows = random_windows()
    segments = split_at_changes(make_df(spark, WINDOW_SCHEMA, rows), ["key"])
    assert collect_tuples(
        explode_days(segments, DAYS[0], DAYS[-1]), "id", "date_day"
    ) == [
        (row[1], as_of_date)
        for row in rows
        for as_of_date in DAYS
        if holds(row, as_of_date)
    ]
    windows = segments.select("key", "valid_from", "valid_to").distinct()
    covered_days = collect_tuples(explode_days(windows, DAYS[0], DAYS[-1]))
    assert len(covered_days) == len(set(covered_days))


def test_as_of_join_returns_latest_valid_period_for_each_day(spark):
    rows = random_windows()
    lookups = [
        (key, as_of_date) for key in (*range(17), None) for as_of_date in (*DAYS, None)
    ] * 2

    def get_expected_id(key, as_of_date):
        valid_rows = [
            row
            for row in rows
            if as_of_date and row[0] == key and holds(row, as_of_date)
        ]
        return (
            max(valid_rows, key=lambda row: (row[2], -row[1]))[1]
            if valid_rows
            else None
        )

    timelines = latest_over_time(
        make_df(spark, WINDOW_SCHEMA, rows), ["key"], "period", ties=["id"]
    )
    lookups_df = make_df(spark, "key int, asked date", lookups)
    joined = as_of_join(lookups_df, timelines, ["key"], "asked", ["id"])
    assert collect_tuples(joined) == sort_tuples(
        (*lookup, get_expected_id(*lookup)) for lookup in lookups
    )


def test_month_ends_respect_window_and_calendar_bounds(spark):
    rows = random_windows()
    snapped = snap_to_month_ends(make_df(spark, WINDOW_SCHEMA, rows), date(2020, 2, 1))
    assert collect_tuples(
        explode_month_ends(snapped, date(2020, 4, 29)), "id", "as_of_date"
    ) == [
        (row[1], month_end)
        for row in rows
        for month_end in (date(2020, 2, 29), date(2020, 3, 31))
        if holds(row, month_end)
    ]


def test_join_overlapping_returns_window_intersections(spark):
    rows = random_windows(60)
    windows = make_df(spark, WINDOW_SCHEMA, rows)
    id_columns = [col("left.id").alias("first"), col("right.id").alias("second")]
    pairs = join_overlapping(
        windows, windows, col("left.key") == col("right.key"), id_columns
    )
    expected = [
        (left[1], right[1], as_of_date)
        for left in rows
        for right in rows
        for as_of_date in DAYS
        if left[0] == right[0] and holds(left, as_of_date) and holds(right, as_of_date)
    ]
    assert collect_tuples(explode_days(pairs, DAYS[0], DAYS[-1])) == expected
    assert pairs.count() == len({row[:2] for row in expected})
