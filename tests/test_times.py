from datetime import date, datetime

from adloom.analytics import periods
from adloom.functions import times
from tests.support import parse_timestamp, evaluate_column_function, make_df, rows


def parse_local_datetime(text):
    return datetime.fromisoformat(text)


def test_iso_strings_default_to_utc_without_offset(spark):
    inputs = ["2024-06-02", " 2024-06-02T10:06:55+0700 ", "2024-03-10 02:30:00.25"]
    expected = [
        parse_timestamp("2024-06-02"),
        parse_timestamp("2024-06-02T03:06:55"),
        parse_timestamp("2024-03-10T02:30:00.25"),
    ]
    assert evaluate_column_function(spark, times.read_instant, inputs) == expected


def test_invalid_iso_strings_parse_to_null(spark):
    inputs = [
        "2024-02-30",
        "2024-6-2",
        "2024-06-02Z",
        "2024-06-02T10:06",
        "2024-06-02\n",
        "2024",
        None,
    ]
    assert evaluate_column_function(spark, times.read_instant, inputs) == [None] * len(
        inputs
    )


def test_local_time_uses_historical_timezone_offsets(spark):
    def format_local_time(col):
        local_time = times.to_wall_time(times.read_instant(col), times.LOCAL_ZONE)
        return times.format_wall_time(local_time, times.ISO_FORMAT)

    assert evaluate_column_function(
        spark,
        format_local_time,
        ["2024-06-02T10:06:55.179Z", "1970-01-01", "2024-03-09 19:30:00"],
    ) == [
        "2024-06-02T17:06:55.179000",
        "1970-01-01T08:00:00.000000",
        "2024-03-10T02:30:00.000000",
    ]


def test_day_first_parsing_accepts_unpadded_fields(spark):
    inputs = [
        "18/06/2024 18:50:29",
        "1/2/2024 3:4:5",
        "31/04/2024 00:00:00",
        "18/06/2024",
    ]
    expected = [
        parse_local_datetime("2024-06-18T18:50:29"),
        parse_local_datetime("2024-02-01T03:04:05"),
        None,
        None,
    ]
    assert evaluate_column_function(spark, times.read_day_first, inputs) == expected


def test_epoch_seconds_are_truncated_toward_zero(spark):
    def parse_to_epoch_seconds(col):
        return times.to_epoch_seconds(
            times.to_instant(times.parse_wall_time(col), times.LOCAL_OFFSET)
        )

    assert evaluate_column_function(
        spark, parse_to_epoch_seconds, ["2024-06-02", "1970-01-01 06:59:58.5"]
    ) == [1717261200, -1]


def test_month_bounds_preserve_time_of_day(spark):
    def make_bound_fn(index):
        return lambda col: times.month_bounds(times.parse_wall_time(col))[index]

    assert evaluate_column_function(
        spark, make_bound_fn(0), ["2024-02-15 10:11:12"]
    ) == [parse_local_datetime("2024-02-01T10:11:12")]
    assert evaluate_column_function(
        spark, make_bound_fn(1), ["2024-02-15 10:11:12"]
    ) == [parse_local_datetime("2024-02-29T10:11:12")]


def test_shift_defaults_to_backward_and_applies_months_first(spark):
    def make_shift_fn(**kwargs):
        return lambda col: times.shift_wall_time(
            times.parse_wall_time(col), months=1, days=1, **kwargs
        )

    assert evaluate_column_function(spark, make_shift_fn(), ["2024-03-31"]) == [
        parse_local_datetime("2024-02-28")
    ]
    assert evaluate_column_function(
        spark, make_shift_fn(forward=True), ["2024-01-31"]
    ) == [parse_local_datetime("2024-03-01")]


def test_is_off_hours_at_support_hour_boundaries(spark):
    inputs = [f"2024-06-02 {time}:00" for time in ("07:59", "08:00", "21:59", "22:00")]
    actual = evaluate_column_function(
        spark, lambda col: times.is_off_hours(times.parse_wall_time(col)), inputs
    )
    assert actual == [True, False, False, True]


def test_day_filter_spans_local_midnight_to_last_microsecond(spark):
    boundaries = [
        "01T16:59:59.999999",
        "01T17:00:00",
        "02T16:59:59.999999",
        "02T17:00:00",
    ]
    timestamps = [(parse_timestamp(f"2024-06-{boundary}"),) for boundary in boundaries]
    result = periods.filter_by_day(
        make_df(spark, "t timestamp", timestamps), "t", date(2024, 6, 2)
    )
    assert rows(result) == timestamps[1:3]


def test_archive_overwrites_only_affected_hour_partition(spark, tmp_path):
    def archive(*responses):
        batch = make_df(spark, "response_id bigint, fetched_at timestamp", responses)
        return periods.archive_by_hour(batch, str(tmp_path))

    archive(
        (1, parse_timestamp("2024-06-01T16:59:59")),
        (2, parse_timestamp("2024-06-01T17:00:00")),
    )
    assert rows(
        archive((3, parse_timestamp("2024-06-01T17:59:59"))), "response_id"
    ) == [(1,), (3,)]
    assert (tmp_path / "year=2024/month=06/day=02/hour=00").is_dir()
