"""Customer and product segmentation using fixed thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import calendar_months_between
from starhouse.functions.numbers import bucketize, total
from starhouse.gold.dimensions import CUSTOMER_DIMENSION
from starhouse.gold.star import Star
from starhouse.operators.reshape import filter_not_null

COST_BREAKPOINTS = (100, 500, 1000)


@dataclass(frozen=True)
class SegmentRule:
    """Thresholds for customer segmentation.

    Customers are 'New' until their purchases span ``established_months`` calendar months. After
    that they are 'VIP' if their spend exceeds ``vip_spend``, and 'Regular' otherwise.
    """

    established_months: int = 12
    vip_spend: int = 5000

    def segment(self, lifespan_months: Column, spend: Column) -> Column:
        """Return the segment label for the given customer lifespan and spend."""
        return (
            F.when(lifespan_months < self.established_months, "New")
            .when(spend > self.vip_spend, "VIP")
            .otherwise("Regular")
        )


DEFAULT_SEGMENT_RULE = SegmentRule()


def lifespan_months() -> Column:
    """Return the calendar months between the first and last sale in a group of fact rows."""
    return calendar_months_between(F.min("sales_date"), F.max("sales_date"))


def products_by_cost(
    products: DataFrame, breakpoints: Sequence[int] = COST_BREAKPOINTS
) -> DataFrame:
    """Compute product count and average cost per cost range from the product dimension."""
    cost_range = bucketize(F.col("cost"), breakpoints, lowest="below").alias(
        "cost_range"
    )
    return products.groupBy(cost_range).agg(
        F.count("*").alias("product_count"), F.avg("cost").alias("avg_cost")
    )


def customers_by_segment(
    star: Star, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Compute customer count and revenue per segment, excluding sales with a null date."""
    sales, customers = star.split_at(CUSTOMER_DIMENSION)
    metrics = (
        filter_not_null(sales, "member", "sales_date")
        .groupBy("member")
        .agg(total("sales_amount").alias("spend"), lifespan_months().alias("lifespan"))
        .join(customers, "member")
    )
    return metrics.groupBy(
        rule.segment(F.col("lifespan"), F.col("spend")).alias("segment")
    ).agg(F.count("*").alias("customer_count"), F.sum("spend").alias("total_sales"))


def segment_migration(
    fact: DataFrame, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Group each year's active customers by prior segment ('None' if new) and year-end segment."""
    customer_years = (
        filter_not_null(fact, "customer_key", "sales_date")
        .groupBy("customer_key", F.year("sales_date").alias("sales_year"))
        .agg(
            total("sales_amount").alias("spend"),
            F.min("sales_date").alias("first_sale"),
            F.max("sales_date").alias("last_sale"),
        )
    )
    window = Window.partitionBy("customer_key").orderBy("sales_year")
    lifespan = calendar_months_between(F.min("first_sale").over(window), "last_sale")
    return (
        customer_years.withColumn(
            "to_segment", rule.segment(lifespan, F.sum("spend").over(window))
        )
        .withColumn("from_segment", F.lag("to_segment", default="None").over(window))
        .groupBy("sales_year", "from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"), F.sum("spend").alias("total_sales"))
    )
