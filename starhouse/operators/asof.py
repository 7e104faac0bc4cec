"""As-of join that matches each event to the latest version starting on or before its date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_index
from starhouse.operators.dedup import deduplicate_by_key
from starhouse.operators.reshape import filter_not_null
from starhouse.scratch import stage

# Keys with more versions than this are bucketed by month for the join.
LONG_HISTORY_THRESHOLD = 32


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: tuple[str, str],
    days: tuple[str, str],
    ties: Sequence[Column | str],
) -> DataFrame:
    """Return each event once, with the version in effect on its date, or nulls if there is none.

    ``keys`` names the join key of the events and of the versions, and ``days`` their date columns.
    Among versions with the same start date, the first in ``ties`` order applies. A null key or
    date never matches.

    The versions are converted to non-overlapping validity periods and equi-joined to the events.
    An event is compared with at most about ``LONG_HISTORY_THRESHOLD`` periods: for keys with more,
    the month is part of the join key. This avoids a quadratic number of comparisons on hot keys.
    """
    (event_key, version_key), (event_date, start_date) = keys, days
    valid_versions = filter_not_null(versions, version_key, start_date)
    key_window = Window.partitionBy(version_key)
    has_long_history = F.count("*").over(key_window) > LONG_HISTORY_THRESHOLD
    timeline = stage(
        deduplicate_by_key(valid_versions, [version_key, start_date], ties).withColumns(
            {
                "_next_start": F.lead(start_date).over(key_window.orderBy(start_date)),
                "_last_month": F.when(
                    has_long_history, month_index(F.max(start_date).over(key_window))
                ),
            }
        )
    )

    last_month = F.col("_last_month")
    next_start = F.col("_next_start")
    months = F.sequence(
        month_index(start_date), F.coalesce(month_index(next_start), last_month)
    )
    periods = timeline.withColumn(
        "_period_month",
        F.explode(F.when(last_month.isNull(), F.lit([0])).otherwise(months)),
    ).drop("_last_month")

    long_history_keys = timeline.filter(
        last_month.isNotNull() & next_start.isNull()
    ).select(F.col(version_key).alias(event_key), last_month)
    if long_history_keys.isEmpty():
        bucketed_events = events.withColumn("_event_month", F.lit(0))
    else:
        bucketed_events = events.join(
            stage(long_history_keys), event_key, "left"
        ).withColumn(
            "_event_month",
            F.when(last_month.isNull(), 0).otherwise(
                F.least(month_index(event_date), last_month)
            ),
        )

    join_condition = (
        (F.col(event_key) == F.col(version_key))
        & (F.col("_event_month") == F.col("_period_month"))
        & (F.col(start_date) <= F.col(event_date))
        & (next_start.isNull() | (F.col(event_date) < next_start))
    )
    return bucketed_events.join(periods, join_condition, "left").select(
        *events.columns, *versions.columns
    )
