"""Infer table relationships and survey skip logic by profiling the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tallyfield.functions.names import quoted
from tallyfield.functions.wide import without_whole_stage_codegen
from tallyfield.operators.codebook import Codebook
from tallyfield.operators.colocation import estimate_key_partitions
from tallyfield.operators.lookups import unique_column_name
from tallyfield.operators.repeats import deduplicate_rows
from tallyfield.operators.shaping import literal_rows, union_all
from tallyfield.shared import checkpoint


def _profile_values(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """Count the ``values`` per frequency profile (``holders``), a list of (column index, row count) pairs.

    Tables are hash-partitioned on all columns to colocate duplicates, and values are counted per partition. Both
    aggregation stages scale by adding partitions, keeping task size bounded. If one row has too many duplicates for
    a partition, partitioning is left to Spark.
    """
    num_partitions = estimate_key_partitions(tables.values())
    partition_col = unique_column_name("slice", *tables.values())
    group_cols = ["value", "_state", "column"]

    def count_values_per_partition(table_name: str) -> DataFrame:
        table_cols = [
            (idx, column)
            for idx, (table, column) in enumerate(columns)
            if table == table_name
        ]
        structs = (
            struct(lit(idx).alias("column"), quoted(column).alias("value"))
            for idx, column in table_cols
        )
        df = tables[table_name].withColumn(
            partition_col, pmod(F.hash("*"), lit(num_partitions or 1))
        )
        distinct_df = (
            df.repartitionById(num_partitions, partition_col) if num_partitions else df
        ).distinct()
        unpivoted_df = distinct_df.select(
            partition_col, "_state", inline(array(*structs))
        ).dropna(subset=group_cols)
        return (
            unpivoted_df.groupBy(partition_col, *group_cols).count().drop(partition_col)
        )

    partial_counts_df = union_all(map(count_values_per_partition, tables))
    if num_partitions:
        partial_counts_df = partial_counts_df.repartition(
            num_partitions * len(tables), "value", "_state"
        )
    value_counts_df = partial_counts_df.groupBy(*group_cols).agg(
        F.sum("count").alias("rows")
    )
    frequency_profile = sort_array(collect_list(struct("column", "rows"))).alias(
        "holders"
    )
    profiles_df = value_counts_df.groupBy("value", "_state").agg(frequency_profile)
    return checkpoint(profiles_df.groupBy("holders").agg(count("*").alias("values")))


def infer_table_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report distinct and shared value counts, join size and cardinality for every cross-table column pair.

    Values are matched within a state, and exact duplicate rows count once. The tables are never joined: each value is
    counted per column, and column pairs are derived from the small set of distinct frequency profiles.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = sorted(
        (
            (table, col)
            for table in tables
            for col in tables[table].drop("_state").columns
        ),
        key=".".join,
    )
    profiles_df = _profile_values(tables, columns).withColumn("a", explode("holders"))
    overlap_df = (
        profiles_df.withColumn("b", explode("holders"))
        .groupBy(F.col("a.column").alias("at_a"), F.col("b.column").alias("at_b"))
        .agg(
            F.sum("values").alias("shared_values"),
            F.sum(F.col("values") * F.col("a.rows") * F.col("b.rows")).alias(
                "join_rows"
            ),
            concat_ws("_to_", *map(_cardinality_label, ("a.rows", "b.rows"))).alias(
                "relationship"
            ),
        )
    )
    column_tables = list(enumerate(table for table, _ in columns))
    pair_indices = [
        [j for j, other in column_tables if j > i and other != table]
        for i, table in column_tables
    ]
    pairs_df = spark.range(1).select(
        posexplode(lit(pair_indices).cast("array<array<int>>")).alias(
            "at_a", "partners"
        )
    )
    pairs_df = pairs_df.select("at_a", explode("partners").alias("at_b")).join(
        overlap_df, ["at_a", "at_b"], "left"
    )
    distinct_counts_df = profiles_df.groupBy(F.col("a.column").alias("at")).agg(
        F.sum("values")
    )
    stats_df = literal_rows(
        spark, enumerate(map(".".join, columns)), "at", "column"
    ).join(distinct_counts_df, "at", "left")
    for side in "ab":
        pairs_df = pairs_df.join(
            stats_df.toDF(f"at_{side}", f"column_{side}", f"values_{side}"),
            f"at_{side}",
        )
    count_cols = "values_a", "values_b", "shared_values", "join_rows"
    return (
        pairs_df.select("column_a", "column_b", *count_cols, "relationship")
        .fillna(0)
        .fillna("none")
    )


def _cardinality_label(rows: str) -> Column:
    return when(F.max(rows) > 1, "many").otherwise("one")


def infer_skip_rules(
    interviews: DataFrame,
    codebook: Codebook,
    min_rows: int = 30,
    min_inside_null_pct: int = 98,
    max_outside_null_pct: int = 80,
    without_repeats: bool = False,
) -> DataFrame:
    """Infer, per year, which codebook entries of a ``gate`` question cause ``skipped_question`` to be skipped.

    The skipped question must be null in at least ``min_inside_null_pct`` percent of the rows with that entry and at
    most ``max_outside_null_pct`` percent of those with another gate entry, with at least ``min_rows`` rows in each
    group. Map-side aggregation means only an entry-by-question count table is shuffled. Setting ``without_repeats``
    drops exact duplicates first, which also shuffles the input rows.
    """
    df = deduplicate_rows(interviews) if without_repeats else interviews
    labelled_df, entry_ids = codebook.entry_ids(df, codes_from=interviews)
    question_names = lit(list(entry_ids)).cast("array<string>")
    null_flags = [f"blank_{idx}" for idx in range(len(entry_ids))]
    encoded_df = labelled_df.select(
        "survey_year",
        without_whole_stage_codegen(
            array(*entry_ids.values()).cast("array<long>")
        ).alias("entries"),
        *(
            quoted(question).isNull().alias(null_flag)
            for question, null_flag in zip(entry_ids, null_flags)
        ),
    )
    gate_window = Window.partitionBy("survey_year", "gate", "skipped")
    # Plain posexplode makes Spark infer a redundant filter at the scan, which evaluates every entry lookup twice.
    counts_df = (
        encoded_df.select("*", posexplode_outer("entries").alias("gate", "entry_id"))
        .dropna(subset=["entry_id"])
        .groupBy("survey_year", "gate", "entry_id")
        .agg(
            count("*").alias("inside_rows"),
            array(*map(count_if, null_flags)).cast("array<long>").alias("blanks"),
        )
        .select("*", posexplode("blanks").alias("skipped", "inside_blank"))
        .withColumn(
            "outside_rows",
            F.sum("inside_rows").over(gate_window) - F.col("inside_rows"),
        )
        .withColumn(
            "outside_blank",
            F.sum("inside_blank").over(gate_window) - F.col("inside_blank"),
        )
    )
    return counts_df.filter(
        (F.col("gate") != F.col("skipped"))
        & (least("inside_rows", "outside_rows") >= min_rows)
        & (100 * F.col("inside_blank") >= min_inside_null_pct * F.col("inside_rows"))
        & (100 * F.col("outside_blank") <= max_outside_null_pct * F.col("outside_rows"))
    ).select(
        *("survey_year", get(question_names, "gate").alias("gate"), "entry_id"),
        get(question_names, "skipped").alias("skipped_question"),
        *("inside_rows", "inside_blank", "outside_rows", "outside_blank"),
    )
