"""Primary key, foreign key and coverage checks for entity tables, and candidate key profiling for staging data.

Cross-table checks avoid joins by using a single aggregation that counts each respondent's rows in every table.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from tallyfield.functions.moments import sum_where
from tallyfield.operators.copies import count_rows_per_key
from tallyfield.operators.shaping import (
    aggregate_rows,
    literal_rows,
    union_with_label,
    union_all,
)
from tallyfield.schema import DEMOGRAPHIC, KEY, Entity


def _count_rows_per_respondent(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    return count_rows_per_key({entity.name: df for entity, df in tables.items()})


def check_primary_keys(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count rows, distinct keys and duplicate keys per entity and state, and flag whether the key is unique."""

    def count_keys(df: DataFrame) -> DataFrame:
        key_counts_df = df.groupBy(*KEY).count()
        return key_counts_df.groupBy("_state").agg(
            F.sum("count").alias("row_count"),
            count("*").alias("key_count"),
            count_if(col("count") > 1).alias("repeated_keys"),
        )

    report_df = union_with_label(
        {entity.name: count_keys(df) for entity, df in tables.items()}, "entity"
    )
    return report_df.withColumn("is_unique", col("repeated_keys") == 0)


def check_foreign_keys(
    tables: Mapping[Entity, DataFrame], parent: Entity = DEMOGRAPHIC
) -> DataFrame:
    """Count matched pairs, orphans and childless parents per child table and state. Passes if there are no orphans."""
    parent_count = col(parent.name)

    def build_aggs(child_count: Column) -> dict[str, Column]:
        return {
            "matched_pairs": F.sum(parent_count * child_count),
            "orphan_rows": sum_where(parent_count == 0, child_count),
            "childless_rows": sum_where(child_count == 0, parent_count),
        }

    aggs_by_child = {
        entity.name: build_aggs(col(entity.name))
        for entity in tables
        if entity != parent
    }
    return (
        aggregate_rows(
            _count_rows_per_respondent(tables), ["_state"], aggs_by_child, "child"
        )
        .filter(greatest("matched_pairs", "orphan_rows", "childless_rows") > 0)
        .select("child", "_state", "matched_pairs", "orphan_rows", "childless_rows")
        .withColumn("passed", col("orphan_rows") == 0)
    )


def check_coverage(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count present and missing respondent keys per entity and state, and flag tables with fewer keys than another."""
    key_counts = {entity.name: count_if(col(entity.name) > 0) for entity in tables}
    max_key_count = array_max(array(*key_counts.values()))
    aggs_by_entity = {
        name: {
            "key_count": key_count,
            "missing_keys": count("*") - key_count,
            "is_short": key_count < max_key_count,
        }
        for name, key_count in key_counts.items()
    }
    report_df = aggregate_rows(
        _count_rows_per_respondent(tables), ["_state"], aggs_by_entity, "entity"
    )
    return report_df.select("entity", "_state", "key_count", "missing_keys", "is_short")


def profile_candidate_keys(
    interviews: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Check whether each candidate key (a list of columns) is non-null and unique within each year."""

    def build_aggs(columns: Sequence[str]) -> dict[str, Column]:
        all_non_null = reduce(and_, (col(column).isNotNull() for column in columns))
        return {
            "filled_rows": count_if(all_non_null),
            "null_rows": count_if(~all_non_null),
            "distinct_values": count_distinct(*columns),
            "is_key": count_distinct(*columns) == count("*"),
        }

    aggs_by_candidate = {
        "+".join(columns): build_aggs(columns) for columns in candidate_keys
    }
    return aggregate_rows(interviews, ["survey_year"], aggs_by_candidate, "candidate")


class JoinKeyProbe(NamedTuple):
    """A question column to evaluate as a join key between two survey years."""

    question: str
    left_year: int
    right_year: int


def probe_join_keys(interviews: DataFrame, probes: Sequence[JoinKeyProbe]) -> DataFrame:
    """For each probe, count left-year rows with a null join key and those with no match in the right year."""
    year, value = col("survey_year"), col("value")

    def build_probe_struct(probe: JoinKeyProbe) -> Column:
        year_cols = [
            lit(getattr(probe, side)).cast("long").alias(side)
            for side in ("left_year", "right_year")
        ]
        return struct(
            lit(probe.question).alias("question"),
            *year_cols,
            col(probe.question).alias("value"),
        )

    value_counts_df = (
        interviews.select(year, inline(array(*map(build_probe_struct, probes))))
        .filter((year == col("left_year")) | (year == col("right_year")))
        .groupBy(*JoinKeyProbe._fields, value)
        .agg(
            *[
                count_if(year == col(f"{side}_year")).alias(f"{side}_rows")
                for side in ("left", "right")
            ]
        )
    )
    return (
        union_all(
            [
                value_counts_df,
                literal_rows(interviews.sparkSession, probes, *JoinKeyProbe._fields),
            ]
        )
        .groupBy(*JoinKeyProbe._fields)
        .agg(
            coalesce(sum_where(value.isNull(), "left_rows"), lit(0)).alias("null_rows"),
            sum_where(value.isNotNull() & (col("right_rows") == 0), "left_rows").alias(
                "unmatched_rows"
            ),
        )
    )
