"""Sales trends over time.

All window functions run on rows pre-aggregated by day, month or year, so window size is bounded by
the date range regardless of how many sales lines a product or customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_index, month_start, calendar_months_between
from starhouse.functions.numbers import label_by_sign, total
from starhouse.gold.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from starhouse.gold.star import Star
from starhouse.operators.reshape import filter_not_null


def monthly_sales(star: Star) -> DataFrame:
    """Compute monthly revenue, distinct customers and units, excluding sales with a null date."""
    sales, customers = star.split_at(CUSTOMER_DIMENSION)
    return (
        filter_not_null(sales, "sales_date")
        .groupBy("member", month_start("sales_date").alias("sales_month"))
        .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
        .join(customers, "member", "left")
        .groupBy("sales_month")
        .agg(
            total("sales").alias("total_sales"),
            F.count("customer_id").alias("customer_count"),
            total("units").alias("total_quantity"),
        )
    )


def cumulative_sales(fact: DataFrame, price_months: int | None = None) -> DataFrame:
    """Compute cumulative revenue and the moving average of monthly average prices, by month.

    The average covers the last ``price_months`` calendar months or, by default, all months to date.
    """
    if price_months is not None and price_months < 1:
        raise ValueError("price_months must be at least 1")
    monthly = (
        filter_not_null(fact, "sales_date")
        .groupBy(month_start("sales_date").alias("sales_month"))
        .agg(
            total("sales_amount").alias("total_sales"),
            F.avg("price").alias("avg_price"),
        )
    )
    window = Window.orderBy(month_index("sales_month"))
    rolling_window = (
        window.rangeBetween(1 - price_months, 0) if price_months else window
    )
    return monthly.select(
        "sales_month",
        "total_sales",
        F.sum("total_sales").over(window).alias("running_sales"),
        "avg_price",
        F.avg("avg_price").over(rolling_window).alias("moving_avg_price"),
    )


def product_moving_price(fact: DataFrame, days: int = 30) -> DataFrame:
    """Compute revenue, cumulative revenue and moving average price per product and sales date.

    The average covers sales lines from that date and the preceding ``days - 1`` calendar days.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    daily = (
        filter_not_null(fact, "product_key", "sales_date")
        .groupBy("product_key", "sales_date")
        .agg(
            total("sales_amount").alias("daily_sales"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("prices"),
        )
    )
    window = Window.partitionBy("product_key").orderBy("day")
    rolling_window = window.rangeBetween(1 - days, 0)
    moving_avg = F.try_divide(
        F.sum("price_sum").over(rolling_window), F.sum("prices").over(rolling_window)
    )
    return daily.withColumn("day", F.unix_date("sales_date")).select(
        "product_key",
        "sales_date",
        "daily_sales",
        F.sum("daily_sales").over(window).alias("running_sales"),
        moving_avg.alias("moving_avg_price"),
    )


def year_over_year(star: Star) -> DataFrame:
    """Compare each product's yearly revenue with its average and its previous year with sales."""
    sales, products = star.split_at(PRODUCT_DIMENSION)
    yearly = (
        filter_not_null(sales, "member", "sales_date")
        .groupBy("member", F.year("sales_date").alias("sales_year"))
        .agg(total("sales_amount").alias("total_sales"))
    )
    product_window = Window.partitionBy("member")
    ordered_window = product_window.orderBy("sales_year")
    yearly_with_baselines = yearly.withColumns(
        {
            "avg_sales": F.avg("total_sales").over(product_window),
            "prior_year": F.lag("sales_year").over(ordered_window),
            "prior_sales": F.lag("total_sales").over(ordered_window),
        }
    )
    diff_from_avg = F.col("total_sales") - F.col("avg_sales")
    diff_from_prior = F.col("total_sales") - F.col("prior_sales")
    return yearly_with_baselines.join(products, "member").select(
        "product_key",
        "sales_year",
        "product_name",
        "total_sales",
        "avg_sales",
        diff_from_avg.alias("diff_from_avg"),
        label_by_sign(diff_from_avg, "Above", "Below", "Avg").alias("avg_change"),
        "prior_year",
        "prior_sales",
        diff_from_prior.alias("diff_from_prior"),
        label_by_sign(diff_from_prior, "Increase", "Decrease", "No change").alias(
            "prior_change"
        ),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly active customers, retention and revenue by first-purchase month cohort."""
    sales, customers = star.split_at(CUSTOMER_DIMENSION)
    active_months = (
        filter_not_null(sales, "member", "sales_date")
        .groupBy("member", month_start("sales_date").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("member")))
        .join(customers, "member")
    )
    cohort_metrics = active_months.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"), total("sales").alias("total_sales"))
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def shipping_lead_times(flat_sales: DataFrame) -> DataFrame:
    """Summarize days from order to shipment per month and country, excluding negative lead times.

    The median and 90th percentile are exact. They are computed from a histogram of lead times, so
    a month's individual sales lines are never sorted or buffered together.
    """
    histogram = (
        flat_sales.filter(F.col("shipping_date") >= F.col("sales_date"))
        .groupBy(
            month_start("sales_date").alias("sales_month"),
            "country",
            F.datediff("shipping_date", "sales_date").alias("days"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("overdue"),
        )
    )
    window = Window.partitionBy("sales_month", "country")
    cumulative_counts = histogram.withColumns(
        {
            "within": F.sum("lines").over(window.orderBy("days")),
            "all": F.sum("lines").over(window),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        return F.min(
            F.when(F.col("within") * 100 >= F.col("all") * percentile, F.col("days"))
        )

    return cumulative_counts.groupBy("sales_month", "country").agg(
        F.sum("lines").alias("line_count"),
        (F.sum(F.col("days") * F.col("lines")) / F.sum("lines")).alias("avg_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.sum("overdue").alias("shipped_after_due"),
    )
