"""Daily time series per campaign, derived from the fact table.

Measures in the fact table are lifetime totals, so summing a campaign's rows overcounts them.
A campaign's *snapshot* for a day is the most recently loaded row with `date_stop` on that UTC day.
A snapshot's *delta* is its value minus that of the previous snapshot.

Rows are deduplicated by aggregation before any window is applied. This leaves one row per campaign
and day regardless of load frequency, so a campaign's window partition or group is bounded by the
number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adloom.fields import FIRST_LOADED, MEASURES
from adloom.functions.numbers import parse_measure
from adloom.functions.times import day_of
from adloom.ingest.records import has_key
from adloom.operators.picking import last_per_key

_SNAPSHOT_ORDER = ("snapshot_day", FIRST_LOADED, "date_stop", "date_start")


def get_daily_snapshots(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return the latest `columns` per `campaign_id` and `snapshot_day`, with numeric measures."""
    return _select_latest_per_key(metrics, ["campaign_id", "snapshot_day"], columns)


def get_latest_snapshots(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return each campaign's latest snapshot, with the same columns as `get_daily_snapshots`."""
    return _select_latest_per_key(metrics, ["campaign_id"], ["snapshot_day", *columns])


def _select_latest_per_key(
    metrics: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    dated_df = metrics.filter(has_key()).withColumn(
        "snapshot_day", day_of(F.col("date_stop"))
    )
    parsed_measures = {
        name: parse_measure(name) for name in columns if name in MEASURES
    }
    return last_per_key(dated_df, keys, _SNAPSHOT_ORDER, columns).withColumns(
        parsed_measures
    )


def campaign_window() -> WindowSpec:
    """Return a window partitioned by campaign and ordered by snapshot day."""
    return Window.partitionBy("campaign_id").orderBy("snapshot_day")


def days_covered() -> Column:
    """Return the days since the campaign's previous snapshot, or null for its first snapshot."""
    return F.datediff("snapshot_day", F.lag("snapshot_day").over(campaign_window()))


def snapshot_delta(measure: str) -> Column:
    """Return a measure's change since the previous snapshot, or null if either value is null.

    A campaign's first snapshot is compared with zero.
    """
    return F.col(measure) - F.lag(measure, 1, 0).over(campaign_window())


def compute_snapshot_deltas(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return daily snapshots with measures replaced by their deltas, plus `days_covered`."""
    deltas = {name: snapshot_delta(name) for name in columns if name in MEASURES}
    return get_daily_snapshots(metrics, *columns).withColumns(
        {**deltas, "days_covered": days_covered()}
    )


def compute_daily_deltas(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return day-over-day deltas, dropping rows where any requested measure is null."""
    measures = [name for name in columns if name in MEASURES]
    return (
        compute_snapshot_deltas(metrics, *columns)
        .filter("days_covered = 1")
        .dropna(subset=measures)
    )
