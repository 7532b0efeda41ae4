"""Filters, projections, unions and unpivots."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when
from pyspark.sql.types import IntegralType

from tallyfield.functions.recodes import Rules, recode, to_integer


def filter_by_states(df: DataFrame, states: Sequence[int]) -> DataFrame:
    """Keep rows whose rounded state code is in ``states``. The range predicates are pushed down to the Parquet scan."""
    state_code = col("_state")
    if isinstance(df.schema["_state"].dataType, IntegralType):
        return df.filter(state_code.isin(*states))
    in_range = reduce(
        or_,
        (state_code.between(state - 0.5, state + 0.5) for state in states),
        lit(False),
    )
    return df.filter(in_range & to_integer(state_code).isin(*states))


def without_codes(
    df: DataFrame, codes_by_column: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Drop rows where any of the given columns is null or holds one of its listed codes."""
    for column, excluded_codes in codes_by_column.items():
        df = df.filter(~col(column).isin(*excluded_codes))
    return df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a computed column without Spark inlining its expression into the predicate.

    An inlined expression over dozens of columns is evaluated twice, and the optimiser's constraint propagation time
    doubles with every aliased column.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def round_to_integers(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Round the given columns, by default all doubles, half away from zero. Strings such as '48.0' are accepted."""
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: to_integer(col(name).cast("double")) for name in columns}
    )


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply each column's recode rules in a single projection."""
    return df.withColumns(
        {
            column: recode(col(column), column_rules)
            for column, column_rules in rules.items()
        }
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], *names: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this does not start a Python worker."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in zip(names, row)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, with a leading ``label_col`` that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot named expressions into rows, with the name in ``label_col`` and the result in ``value_col``."""
    wide_df = df.select(
        *id_cols, *[column.alias(name) for name, column in values.items()]
    )
    return wide_df.unpivot(list(id_cols), list(values), label_col, value_col)


def _labelled_structs(
    row_exprs: Mapping[str, Mapping[str, Column]], label_col: str
) -> Column:
    return array(
        *[
            struct(
                lit(name).alias(label_col),
                *[column.alias(alias) for alias, column in columns.items()]
            )
            for name, columns in row_exprs.items()
        ]
    )


def melt_rows(
    df: DataFrame,
    id_cols: Sequence[str],
    row_exprs: Mapping[str, Mapping[str, Column]],
    label_col: str,
) -> DataFrame:
    """Unpivot like ``melt``, but with multiple value columns. ``row_exprs`` maps each label to its row's columns."""
    return df.select(*id_cols, inline(_labelled_structs(row_exprs, label_col)))


def aggregate_rows(
    df: DataFrame,
    by: Sequence[str],
    row_exprs: Mapping[str, Mapping[str, Column]],
    label_col: str,
) -> DataFrame:
    """Compute all aggregates in one pass, then unpivot only the results, as in ``melt_rows``."""
    return (
        df.groupBy(*by)
        .agg(_labelled_structs(row_exprs, label_col).alias("_rows"))
        .select(*by, inline("_rows"))
    )
