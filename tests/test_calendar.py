"""Tests for building the panel from overlapping snapshots."""

import itertools
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nightyield.operators import calendar
from nightyield.operators.cleansing import cleanse_calendar, cleanse_listings
from nightyield.operators.panel import build_panel
from nightyield.operators.snapshots import Schedule, SnapshotInterval
from nightyield.schemas import names
from tests.building import (
    INF,
    make_calendar_rows,
    physical_plan,
    make_raw_calendar,
    make_raw_listings,
    values,
    make_listing_row,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_snapshots_take_effect_in_date_order_regardless_of_file_name():
    rows = [
        *make_calendar_rows("c", 1, "2020-03-15", 1),
        *make_calendar_rows("b2", 1, "2020-04-14", 1),
        *make_calendar_rows("b1", 1, "2020-04-14", 1),
    ]
    rows += [
        *make_calendar_rows("a", 1, "2020-05-31", 1),
        (1, "2020-02-30", "t", "$1", "$1", "undated"),
    ]
    assert calendar.build_snapshot_schedule(make_raw_calendar(rows)).spans == [
        ("c", date(2020, 3, 15), date(2020, 4, 14)),
        ("b2", date(2020, 4, 14), date(2020, 5, 31)),
        ("a", date(2020, 5, 31), date(2020, 6, 30)),
    ]
    assert values(
        calendar.audit_files(make_raw_calendar(rows + rows[:1])).drop(
            "scraped_date", "listings"
        )
    ) == [
        ("a", date(2020, 6, 30), 1, 0, 0, 1, 0),
        ("b1", date(2020, 4, 14), 1, 0, 1, 0, 0),
        ("b2", date(2020, 5, 31), 1, 0, 0, 1, 0),
        ("c", date(2020, 4, 14), 2, 0, 0, 1, 1),
        ("undated", None, 1, 1, 0, 0, 0),
    ]


def test_schedule_changes_equal_symmetric_difference_of_days():
    def expand_to_days(schedule: Schedule) -> set:
        return {
            (file, start + timedelta(n))
            for file, start, end in schedule.spans
            for n in range((end - start).days)
        }

    bounds = [date(2020, 1, 29) + timedelta(offset) for offset in range(0, 10, 2)]
    schedules = [Schedule([])] + [
        Schedule([SnapshotInterval("a", *pair)])
        for pair in itertools.combinations(bounds, 2)
    ]
    for before, after in itertools.product(schedules, schedules):
        assert expand_to_days(before.changes(after)) == expand_to_days(
            before
        ) ^ expand_to_days(after)
        assert before.changes(after).months() == {
            str(day)[:7] for _, day in expand_to_days(before) ^ expand_to_days(after)
        }


def test_listing_missing_from_newer_snapshot_is_not_filled_from_older_one():
    rows = [
        *make_calendar_rows("old", 1, "2020-01-01", 4, 10),
        *make_calendar_rows("old", 2, "2020-01-01", 4),
    ]
    rows += make_calendar_rows("new", 1, "2020-01-03", 2, 20)
    nights_df = calendar.trim_snapshots(make_raw_calendar(rows)).select(
        "id", F.day("date").alias("day"), "txn_price"
    )
    assert values(nights_df) == [
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 20),
        (1, 4, 20),
        (2, 1, 100),
        (2, 2, 100),
    ]


def test_monthly_aggregation_deduplicates_nights_using_max_values():
    rows = [
        (1, "2020-01-01", "f", "$100.00", None, "a"),
        (1, "2020-01-02", "t", "$120.00", "$10.00", "a"),
        *[(1, "2020-01-31", "t", "$1,000.00", "$20.00", "a")] * 50,
        (1, "2020-01-31", "f", "$5.00", "$31.00", "a"),
        (1, "2020-01-04", "f", "nan", None, "a"),
        (2, "2020-01-05", "?", None, None, "a"),
    ]
    monthly_df = calendar.aggregate_monthly_calendar(
        calendar.select_effective_rows(make_raw_calendar(rows))
    )
    assert values(monthly_df) == [
        (1, "2020-01", 120, 20.5, 3),
        (2, "2020-01", None, None, 0),
    ]
    assert physical_plan(monthly_df).count("Exchange hashpartitioning") == 1


def test_weekly_aggregation_spans_year_boundary():
    nights_df = calendar.select_effective_rows(
        make_raw_calendar(make_calendar_rows("a", 1, "2019-12-29", 9, available="f"))
    )
    assert values(
        calendar.aggregate_weekly_calendar(nights_df), "week_start", "nights", "booked"
    ) == [
        (date(2019, 12, 23), 1, 1),
        (date(2019, 12, 30), 7, 7),
        (date(2020, 1, 6), 1, 1),
    ]


def test_late_booking_pickup_compares_only_consecutive_snapshots():
    rows = [
        *make_calendar_rows("a", 1, "2020-01-01", 20),
        *make_calendar_rows("a", 2, "2020-01-01", 20),
    ]
    rows += [
        *make_calendar_rows("b", 1, "2020-01-10", 9, available="f"),
        *make_calendar_rows("c", 2, "2020-01-15", 3, available="f"),
    ]
    pickup_df = calendar.compute_late_booking_pickup(make_raw_calendar(rows))
    assert values(pickup_df) == [("b", 0, 7, 7, 7, 0, 1), ("b", 1, 2, 2, 2, 0, 1)]


def test_cleansing_preserves_all_rows_and_adds_snapshot_date():
    listings_df = cleanse_listings(
        make_raw_listings(
            [
                make_listing_row(
                    "a",
                    1,
                    "2020-01-31",
                    property_type=" ÉTAGE",
                    cleaning_fee="$1,000.00",
                    bathrooms=INF,
                ),
                make_listing_row(
                    "a",
                    2,
                    "2020-02-02",
                    host_response_rate="95%",
                    minimum_nights_avg_ntm=2.5,
                ),
                make_listing_row("b", 3, "junk"),
            ]
        )
    )
    assert len(listings_df.columns) == 77
    checked_columns = names(
        "id year_month property_type cleaning_fee bathrooms host_response_rate avg_minimum_nights"
    )
    assert values(listings_df, *checked_columns) == [
        (1, "2020-01", " étage", 1000, None, None, None),
        (2, "2020-01", None, None, None, 95, 2.5),
        (3, None, None, None, None, None, None),
    ]
    nights_df = cleanse_calendar(
        make_raw_calendar(
            [(1, "x", "f", "-$2", "", "a"), (1, "2020-01-05", None, None, "0", "a")]
        )
    )
    assert values(
        nights_df, "date", "booked", "base_price", "txn_price", "scraped_date"
    ) == [
        (None, 1, -2, None, date(2020, 1, 5)),
        (date(2020, 1, 5), None, None, 0, date(2020, 1, 5)),
    ]


def test_panel_uses_entire_row_from_latest_snapshot_per_month():
    calendar_rows = [
        *make_calendar_rows("a", 1, "2020-01-20", 20),
        *make_calendar_rows("a", 2, "2020-01-20", 1),
    ]
    listing_rows = [
        make_listing_row("z", 1, "2020-01-01", beds=1),
        make_listing_row("b", 1, "2020-01-20", beds=2),
        make_listing_row("c", 1, "2020-01-20"),
    ]
    panel_df = build_panel(
        make_raw_calendar(calendar_rows),
        make_raw_listings(
            [*listing_rows, *listing_rows, make_listing_row("c", 3, "2020-01-21")]
        ),
    )
    assert len(panel_df.columns) == 79
    assert values(panel_df, "id", "year_month", "beds") == [(1, "2020-01", None)]


def test_empty_snapshots_produce_empty_panel():
    assert build_panel(make_raw_calendar([]), make_raw_listings([])).collect() == []


def test_rejects_snapshots_missing_required_columns():
    with pytest.raises(ValueError, match="listing snapshots: beds, city"):
        cleanse_listings(make_raw_listings([]).drop("city", "beds"))
    with pytest.raises(ValueError, match="calendar snapshots: date"):
        calendar.trim_snapshots(make_raw_calendar([]).drop("date"))
