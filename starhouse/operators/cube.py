"""Cube aggregation with exact distinct counts at every level."""

from collections.abc import Mapping, Sequence
from itertools import chain, combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numbers import total
from starhouse.operators.reshape import explode_records


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Mapping[str, str],
    distinct: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``df`` over every grouping set of the dimensions.

    ``dimensions`` maps a flag name to its dimension column; the flag is true when grouping by it.
    ``distinct`` maps an output column to the id column whose distinct non-null values it counts,
    and ``sums`` maps an output column to the expression to sum, treating null as 0.

    A plain cube would shuffle every row once per grouping set and distinct count, 24 times for three
    dimensions and two counts. Here rows are pre-aggregated to one per id and cell. For each grouping
    set, one cell per id and subtotal is flagged, and the flags can be summed like any measure.
    A hot id sends no more rows to its task than the cube has cells.
    """
    dim_cols = list(dimensions.values())
    id_cols = list(distinct.values())
    grouping_sets = [
        group_cols
        for size in range(len(dim_cols) + 1)
        for group_cols in combinations(dim_cols, size)
    ]

    in_first_set = F.grouping(id_cols[0]) == 0
    per_id_df = (
        df.withColumns(dict(sums))
        .groupingSets([[*dim_cols, id_col] for id_col in id_cols], *dim_cols, *id_cols)
        .agg(*(F.when(in_first_set, F.sum(name)).alias(name) for name in sums))
    )
    flagged_df = per_id_df.withColumns(
        {
            f"_first_{i}": _is_first_cell(id_cols, dim_cols, group_cols)
            for i, group_cols in enumerate(grouping_sets)
        }
    )
    cell_totals = flagged_df.groupBy(*dim_cols).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.expr(f"count({id_col}) FILTER (WHERE _first_{i}) AS {name}_{i}")
            for name, id_col in distinct.items()
            for i in range(len(grouping_sets))
        ),
    )

    exploded_sets = explode_records(
        {flag: F.lit(name in group_cols) for flag, name in dimensions.items()}
        | {name: F.col(f"{name}_{i}") for name in distinct}
        for i, group_cols in enumerate(grouping_sets)
    )
    masked_dims = (
        F.when(F.col(flag), F.col(name)).alias(name)
        for flag, name in dimensions.items()
    )
    return (
        cell_totals.select(exploded_sets, *dim_cols, *sums)
        .groupBy(*dimensions, *masked_dims)
        .agg(*(total(name).alias(name) for name in [*distinct, *sums]))
    )


def _is_first_cell(
    id_cols: Sequence[str], dim_cols: list[str], group_cols: Sequence[str]
) -> Column:
    """Return whether a row is the first for its id among rows with equal ``group_cols`` values."""
    if len(group_cols) == len(dim_cols):
        return F.lit(True)
    # Any order that starts with the grouping columns works. Rotations let grouping sets share a sort.
    sort_orders = chain(
        (dim_cols[n:] + dim_cols[:n] for n in range(len(dim_cols))),
        permutations(dim_cols),
    )
    order = next(
        order
        for order in sort_orders
        if set(order[: len(group_cols)]) == set(group_cols)
    )
    id_window = Window.partitionBy(*id_cols).orderBy(*order)
    is_first = F.row_number().over(id_window) == 1
    for name in group_cols:
        is_first |= ~F.col(name).eqNullSafe(F.lag(name).over(id_window))
    return is_first
