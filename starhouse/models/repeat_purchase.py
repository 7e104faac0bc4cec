"""Repeat-purchase propensity model trained on historical customer behaviour."""

from datetime import date
from math import ceil

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.reshape import filter_not_null, explode_records
from starhouse.scratch import scratch_scope, stage

# Number of historical customer snapshots to train on. They are spread over two horizons, which
# covers every season for a six-month horizon, or over the available history if that is shorter.
_NUM_TRAINING_SNAPSHOTS = 4
# Strength of the prior that shrinks coefficients towards 0, as a number of training samples.
_PRIOR_SAMPLE_SIZE = 30


def score_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Estimate each customer's probability of buying again within the horizon.

    Scores customers with cleaned sales lines up to ``cutoff``. A logistic regression is trained on
    earlier snapshots, each observed for the horizon or until the cutoff. Observation time is a
    feature, so even a history shorter than the horizon shows how the probability grows with it.
    Sales after the cutoff only supply ``bought_again``, for evaluating the scores.
    """
    with scratch_scope(sales.sparkSession) as stage_result:
        visits = stage(
            filter_not_null(sales, "sls_cust_id", "sls_order_dt")
            .select(
                F.col("sls_cust_id").alias("customer_id"),
                F.col("sls_order_dt").alias("day"),
            )
            .distinct()
        )
        snapshots = stage_result(
            _build_customer_snapshots(visits, cutoff, horizon_months)
        )
    training_df = snapshots.filter("days_ago > 0")
    scoring_df = snapshots.filter("days_ago = 0")

    num_samples, num_positives = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < num_positives < num_samples:
        probability = _fit_probability_expr(
            training_df, regularisation=_PRIOR_SAMPLE_SIZE / num_samples
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_positives + 1) / (num_samples + 2))
    return scoring_df.select(
        "customer_id", probability.alias("probability"), "bought_again"
    )


def _count_history_days(visits: DataFrame, cutoff: date, longest_pause: int) -> int:
    """Return the length in days of the sales history up to the cutoff.

    Ignores outliers: visits before a gap exceeding ``longest_pause``, and the oldest 1% of the rest.
    """
    age = (F.datediff(F.lit(cutoff), "day") + 1).alias("age")
    daily_counts = sorted(visits.filter(age > 0).groupBy(age).count().collect())
    ages, counts = np.array(daily_counts or [(1, 1)]).T
    first_gap_idx = np.argmax(np.append(np.diff(ages) > longest_pause, True)) + 1
    cumulative_counts = np.cumsum(counts[:first_gap_idx])
    return int(ages[np.searchsorted(cumulative_counts, 0.99 * cumulative_counts[-1])])


def _build_customer_snapshots(
    visits: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Build each customer's features and label as of the cutoff and each training date."""
    horizon_days = round(horizon_months * 30.5)
    history_days = _count_history_days(visits, cutoff, longest_pause=horizon_days)
    step_days = min(
        2 * horizon_days / _NUM_TRAINING_SNAPSHOTS,
        history_days / (_NUM_TRAINING_SNAPSHOTS + 1),
    )
    day_after_cutoff = F.date_add(F.lit(cutoff), 1)

    def build_label_window(days_ago: int) -> dict[str, Column]:
        start = F.date_sub(day_after_cutoff, days_ago)
        end = F.add_months(start, horizon_months)
        end = F.least(end, day_after_cutoff) if days_ago else end
        observed_fraction = F.datediff(end, start) / horizon_days
        return {
            "days_ago": F.lit(days_ago),
            "start": start,
            "end": end,
            "watched": observed_fraction,
        }

    snapshot_offsets = sorted(
        {ceil(step_days * i) for i in range(_NUM_TRAINING_SNAPSHOTS + 1)}
    )
    day, start = F.col("day"), F.col("start")
    days_before = F.when(
        day < start, F.least(F.datediff(start, day), F.lit(history_days))
    )
    return (
        visits.select("*", explode_records(map(build_label_window, snapshot_offsets)))
        .groupBy("customer_id", "days_ago", "watched")
        .agg(
            F.min(days_before).alias("recency"),
            F.max(days_before).alias("tenure"),
            F.count(days_before).alias("visits"),
            F.count_if(days_before <= 182).alias("visits_half_year"),
            F.count_if(days_before <= 365).alias("visits_year"),
            F.bool_or((day >= start) & (day < F.col("end"))).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _fit_probability_expr(training_df: DataFrame, regularisation: float) -> Column:
    """Fit the logistic regression and return it as a column expression over a customer snapshot.

    Besides recency, tenure and frequency, it uses the number of visits expected since the last one
    at the customer's usual rate, which separates churned regulars from infrequent buyers. The
    observation time goes through a saturating transform, since some customers never return.
    """
    missed_visits = F.col("recency") * F.col("visits") / (F.col("tenure") + 90)
    measures = [
        "recency",
        "tenure",
        "visits",
        "visits_half_year",
        "visits_year",
        missed_visits,
    ]
    exposure = F.log(F.col("watched") / (F.col("watched") + 1))
    features = [*map(F.log1p, measures), F.col("recency") / 365, exposure]
    examples = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=regularisation, tol=1e-5).fit(examples)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (
        1
        + F.exp(-sum((feature * weight for feature, weight in terms), model.intercept))
    )
