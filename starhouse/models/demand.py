"""Forecast of units sold per category and month: a yearly trend times a seasonal profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numbers import total

# Prior weight of the global seasonal profile, measured in units of a category's own sales.
# Small categories, whose monthly sales are mostly noise, are shrunk towards the global profile.
SEASONAL_PRIOR_UNITS = 2000


def forecast_demand(sales: DataFrame, year: int, history_years: int = 4) -> DataFrame:
    """Return monthly forecasts and actuals for ``year``, for each category with prior sales.

    A least-squares trend over a category's yearly units gives its total for ``year``, which is
    allocated to months by their historical share. Only ``actual_units`` uses data from ``year``
    itself. The fact table is reduced to twelve rows per category in a single aggregation.
    """
    if history_years < 1:
        raise ValueError("history_years must be at least 1")
    sales_year = F.year("sales_date")
    quantity = F.col("quantity")
    is_historical = sales_year < year
    filtered_sales = sales.filter(
        F.col("category").isNotNull() & sales_year.between(year - history_years, year)
    )
    # The year's offset from the midpoint of the history, doubled to keep the sums integral.
    year_offset = 2 * (sales_year - year) + history_years + 1
    monthly_sales = filtered_sales.groupBy(
        "category", F.month("sales_date").alias("sold_in")
    ).agg(
        F.count_if(is_historical).alias("lines"),
        total(F.when(is_historical, quantity)).alias("units"),
        total(F.when(is_historical, quantity.cast("bigint") * year_offset)).alias(
            "moment"
        ),
        total(F.when(~is_historical, quantity)).alias("actual_units"),
    )

    is_same_month = F.col("month") == F.col("sold_in")
    category_months = (
        monthly_sales.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy("category", "month")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("all_units"),
            F.sum("moment").alias("moment"),
            F.greatest(total(F.when(is_same_month, F.col("units"))), F.lit(0)).alias(
                "units"
            ),
            total(F.when(is_same_month, F.col("actual_units"))).alias("actual_units"),
        )
        .filter(F.col("lines") > 0)
    )

    squared_offsets = history_years * (history_years**2 - 1) / 3
    growth = (
        F.col("moment") * (history_years + 1) / squared_offsets
        if squared_offsets
        else 0
    )
    annual_forecast = F.greatest(F.col("all_units") / history_years + growth, F.lit(0))

    def sum_units_by(*partition_cols: str) -> Column:
        return F.sum("units").over(Window.partitionBy(*partition_cols))

    global_share = (sum_units_by("month") + 1) / (sum_units_by() + 12)
    seasonal_share = (F.col("units") + global_share * SEASONAL_PRIOR_UNITS) / (
        sum_units_by("category") + SEASONAL_PRIOR_UNITS
    )
    return category_months.select(
        "category",
        F.make_date(F.lit(year), "month", F.lit(1)).alias("sales_month"),
        "actual_units",
        (annual_forecast * seasonal_share).alias("forecast_units"),
    )
