"""Reshaping helpers for computing multiple results from a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, lit, posexplode


def stack(
    rows: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column | str],
    label_col: str = "dimension",
    value: str = "value",
) -> DataFrame:
    """Unpivot each input row into one row per entry of ``values``, keeping ``id_cols``.

    Unlike ``unpivot``, this preserves the partitioning of ``rows``, so it never causes a shuffle.
    """
    if not values:
        raise ValueError(f"At least one {label_col} is needed.")
    stacked_df = rows.select(
        *id_cols, posexplode(array(*values.values())).alias(label_col, value)
    )
    return stacked_df.withColumn(label_col, get(lit(list(values)), label_col))


def label_matches(
    rows: DataFrame,
    id_cols: Sequence[str],
    conditions: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """Return one row per input row and matching condition, with the condition's label."""
    return (
        stack(rows, id_cols, conditions, label_col, "_met").where("_met").drop("_met")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so it is evaluated only once per row.

    Otherwise the optimizer inlines the expression into every filter that references the column.
    """
    return explode(array(expr))


def add_up(rows: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Sum the ``counts`` columns, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in counts]
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])
