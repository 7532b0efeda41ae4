"""Transform staged interviews into integer-typed entity tables without exact duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallyfield.functions.csv_fields import is_number
from tallyfield.functions.names import quoted
from tallyfield.operators.colocation import (
    deduplicate_partitioned_by_respondent,
    estimate_respondent_partitions,
)
from tallyfield.operators.shaping import (
    round_to_integers,
    filter_by_states,
    union_with_label,
    union_all,
)
from tallyfield.plans.quality.keys import check_primary_keys
from tallyfield.schema import (
    ENTITIES,
    ENTITY_ANSWERS,
    KEY,
    COLUMN_RENAMES,
    STAGED_ANSWERS,
    Entity,
    Rename,
)
from tallyfield.session import run_concurrently
from tallyfield.shared import cached
from tallyfield.sources.catalog import Layer

KEY_REPORT_TABLE = "entity_keys"


class RowCountMismatch(RuntimeError):
    """Raised when a written table's row count differs from that of its input."""


def harmonise_renamed_columns(
    interviews: DataFrame, renames: Sequence[Rename] = COLUMN_RENAMES
) -> DataFrame:
    """Map each renamed question to its original column name, choosing the source column by survey year."""
    for rename in renames:
        uses_new_name = col("survey_year") >= rename.first_year
        answer = when(uses_new_name, col(rename.new_name)).otherwise(
            col(rename.question)
        )
        interviews = interviews.withColumn(rename.question, answer).drop(
            rename.new_name
        )
    return interviews


def unite_years(interviews: DataFrame) -> DataFrame:
    """Select the key, year and modelled answers of every interview as integers, with harmonised column names."""
    return round_to_integers(
        harmonise_renamed_columns(interviews).select(
            "seqno", "_state", "survey_year", *ENTITY_ANSWERS
        )
    )


def union_yearly_tables(
    spark: SparkSession,
    tables: Mapping[int, DataFrame],
    questions: Sequence[str] = STAGED_ANSWERS,
    renames: Sequence[Rename] = (),
) -> DataFrame:
    """Union yearly tables whose schemas may differ, returning the year plus the key and ``questions`` as doubles.

    Renamed questions are read from the column used in each year. Non-numeric strings and missing columns become null.
    """

    def resolve_column(year: int, question: str) -> Column:
        name_history = [
            (rename.first_year, rename.new_name)
            for rename in renames
            if rename.question == question
        ]
        name = max(
            (entry for entry in name_history if entry[0] <= year),
            default=(year, question),
        )[1]
        source_type = dict(tables[year].dtypes).get(name)
        value = quoted(name) if source_type else lit(None)
        return (
            (when(is_number(value), value) if source_type == "string" else value)
            .cast("double")
            .alias(question)
        )

    names = list(dict.fromkeys([*KEY, *questions]))
    null_cols = (lit(None).cast("double").alias(name) for name in names)
    dfs = [
        df.select("survey_year", *(resolve_column(year, name) for name in names))
        for year, df in tables.items()
    ]
    return union_all(
        dfs or [spark.range(0).select(col("id").alias("survey_year"), *null_cols)]
    )


def write_unioned_years(
    layer: Layer, interviews: DataFrame, table: str = "all_years"
) -> DataFrame:
    """Overwrite a table with the ``unite_years`` output and raise if any year's row count differs from the input."""
    all_years_df = unite_years(interviews)
    stored_df = layer.replace(table, all_years_df, partition_by=["survey_year"]).select(
        all_years_df.columns
    )
    years_df = union_with_label(
        {
            "input": interviews.select("survey_year"),
            "stored": stored_df.select("survey_year"),
        },
        "side",
    )
    counts_df = (
        years_df.groupBy("survey_year").pivot("side", ["input", "stored"]).count()
    )
    mismatch = counts_df.filter(~col("input").eqNullSafe(col("stored"))).first()
    if mismatch:
        raise RowCountMismatch(f"{layer.qualified(table)}: {mismatch.asDict()}")
    return stored_df


def select_modelled_rows(
    interviews: DataFrame, states: Sequence[int], years: Sequence[int]
) -> DataFrame:
    """Apply ``unite_years`` to the given states and years. Both filters are pushed down to the scan."""
    return unite_years(
        filter_by_states(interviews, states).filter(col("survey_year").isin(*years))
    )


def model_entity(
    layer: Layer,
    rows: DataFrame,
    entity: Entity,
    buckets: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Select the entity's columns from ``rows``, deduplicate, and overwrite ``table`` (default: the entity's name)."""
    return layer.replace(
        table or entity.name,
        deduplicate_partitioned_by_respondent(rows.select(*entity.columns), buckets),
        buckets,
    )


def model_entities(
    layer: Layer, interviews: DataFrame, states: Sequence[int], years: Sequence[int]
) -> dict[Entity, DataFrame]:
    """Overwrite the five entity tables and write their row and key counts per state to ``entity_keys``."""
    with cached(select_modelled_rows(interviews, states, years)) as df:
        buckets = estimate_respondent_partitions([df])
        tables = run_concurrently(
            layer.spark,
            lambda entity: model_entity(layer, df, entity, buckets),
            ENTITIES,
        )
    layer.replace(KEY_REPORT_TABLE, check_primary_keys(tables))
    return tables


def rebuild_entity(
    layer: Layer, source_df: DataFrame, entity: Entity, buckets: int | None = None
) -> DataFrame:
    """Drop and rebuild an entity's table. The old table is not read, so a rerun recovers from an interrupted run."""
    layer.drop(entity.name)
    return model_entity(layer, source_df, entity, buckets)


def rebuild_deduplicated(
    layer: Layer, sources: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Rebuild entity tables without exact duplicates, and report before/after row counts and key uniqueness."""
    buckets = estimate_respondent_partitions(sources.values())
    rebuilt = run_concurrently(
        layer.spark,
        lambda entity: rebuild_entity(layer, sources[entity], entity, buckets),
        sources,
    )
    before_df = (
        union_entities(sources)
        .groupBy("entity", "_state")
        .agg(count("*").alias("rows_before"))
    )
    after_df = (
        check_primary_keys(rebuilt)
        .withColumnRenamed("row_count", "rows_after")
        .drop("repeated_keys")
    )
    return before_df.join(after_df, ["entity", "_state"])


def union_entities(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union entity tables, labelling each row's source in ``entity``. Missing columns are filled with nulls."""
    return union_with_label(
        {entity.name: df for entity, df in tables.items()}, "entity"
    )
