"""Enforce primary key uniqueness and referential integrity in the entity tables.

Dropping exact duplicates leaves conflicting duplicates, which still cause join fan-out. This job resolves them
so that the tables can be joined one-to-one. Orphan rows are quarantined rather than dropped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyfield.operators.copies import select_most_complete_records
from tallyfield.plans.modelling.entities import union_entities
from tallyfield.schema import DEMOGRAPHIC, KEY, Entity
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Layer


def deduplicate_respondents(df: DataFrame, parent_df: DataFrame | None) -> DataFrame:
    """Return each respondent's most complete record, with their row count (``copies``) and a ``has_parent`` flag.

    Both sides are deduplicated by respondent before the join, so a hot key cannot skew it.
    """
    deduplicated_df = select_most_complete_records(df)
    if parent_df is None:
        return deduplicated_df.withColumn("has_parent", lit(True))
    parent_keys_df = (
        parent_df.select(*KEY).distinct().withColumn("has_parent", lit(True))
    )
    return deduplicated_df.join(parent_keys_df, list(KEY), "left").fillna(
        False, ["has_parent"]
    )


def repair_keys(
    layer: Layer, tables: Mapping[Entity, DataFrame], parent: Entity = DEMOGRAPHIC
) -> DataFrame:
    """Overwrite ``<entity>_settled`` and split it into the views ``<entity>_keyed`` and ``<entity>_orphans``.

    Returns audit counts per entity and state, where ``rows_before`` is the sum of the other three counts.
    """

    def repair_entity(entity: Entity) -> DataFrame:
        table = f"{entity.name}_settled"
        stored_df = layer.replace(
            table,
            deduplicate_respondents(
                tables[entity], None if entity == parent else tables[parent]
            ),
        )
        select_sql = f"SELECT {', '.join(entity.columns)} FROM {layer.qualified(table)}"
        layer.publish(f"{entity.name}_keyed", f"{select_sql} WHERE has_parent")
        layer.publish(f"{entity.name}_orphans", f"{select_sql} WHERE NOT has_parent")
        return stored_df

    return (
        union_entities(run_concurrently(layer.spark, repair_entity, tables))
        .groupBy("entity", "_state")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.sum(col("copies") - 1).alias("surplus_copies"),
            count_if(~col("has_parent")).alias("orphans"),
            count_if("has_parent").alias("rows_after"),
        )
    )
