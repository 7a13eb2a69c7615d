"""Reshaping helpers: rollups with labelled subtotals, and unpivoting named cases into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, stack, when

from ledgerloom.functions.aggregates import ALL


def roll_up(
    rows: DataFrame, levels: Sequence[Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate at several grouping levels in one pass, labelling rolled-up string dimensions 'ALL'.

    Rows already partitioned by columns common to every level are aggregated without a shuffle. Grouping
    sets would shuffle them again, because Spark does not preserve the partitioning there.
    """

    def build_grouping_column(dimension: str) -> Column:
        rolled_up_levels = [
            index for index, level in enumerate(levels) if dimension not in level
        ]
        if not rolled_up_levels:
            return col(dimension)
        return (
            when(col("_level").isin(rolled_up_levels), ALL)
            .otherwise(col(dimension))
            .alias(dimension)
        )

    dimensions = dict.fromkeys(dimension for level in levels for dimension in level)
    return (
        rows.withColumn("_level", explode(lit(list(range(len(levels))))))
        .groupBy("_level", *map(build_grouping_column, dimensions))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .drop("_level")
    )


def stack_cases(names: Sequence[str], **cases: Sequence[Column | str]) -> Column:
    """Return a ``stack`` expression for ``select`` that emits one row per case: its name, then its values."""
    cells = [cell for case, values in cases.items() for cell in (lit(case), *values)]
    return stack(lit(len(cases)), *cells).alias(*names)
