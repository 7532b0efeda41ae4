"""Modelling jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_diff

from tallyfield.operators.copies import (
    merge_consistent_answers,
    select_most_complete_records,
)
from tallyfield.plans.modelling.corrections import merge_feed, write_merge_target
from tallyfield.plans.modelling.entities import (
    model_entities,
    rebuild_deduplicated,
    union_entities,
    write_unioned_years,
)
from tallyfield.plans.modelling.history import merge_into_history
from tallyfield.plans.modelling.key_repair import repair_keys
from tallyfield.schema import (
    ANSWER_ENTITIES,
    ENTITIES,
    HEALTH,
    MODELLED_STATES,
    MODELLED_YEARS,
)
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import Inputs, read_entities, read_table


def model_state_entities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the modelled states' interviews to five entity tables and return their union."""
    interviews = read_table(spark, inputs, "interviews")
    return union_entities(
        model_entities(
            Warehouse.fresh(spark).modelled, interviews, MODELLED_STATES, MODELLED_YEARS
        )
    )


def rebuild_entities_without_repeats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the entity tables, rebuild them without exact duplicates, and report remaining primary key violations."""
    layer = Warehouse.fresh(spark).modelled
    sources = read_entities(spark, inputs, ENTITIES)
    run_concurrently(
        spark, lambda entity: layer.create(entity.name, sources[entity]), sources
    )
    return rebuild_deduplicated(layer, sources)


def union_years(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write all years and states to one integer-typed table, harmonising the renamed employment column."""
    return write_unioned_years(
        Warehouse.fresh(spark).modelled, read_table(spark, inputs, "interviews")
    )


def upsert_health_from_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the health entity table, upsert late-arriving and corrected interviews, and read it back."""
    layer = Warehouse.fresh(spark).modelled
    write_merge_target(
        layer, "current_health", read_table(spark, inputs, "interviews"), HEALTH
    )
    return merge_feed(
        layer, "current_health", read_table(spark, inputs, "interview_feed")
    ).drop("recorded_at")


def interview_correction_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write each respondent's answer history from on-time messages, then merge in late-arriving ones."""
    layer = Warehouse.fresh(spark).modelled
    feed_df = read_table(spark, inputs, "interview_feed")
    is_late = (timestamp_diff("day", "recorded_at", "received_at") >= 1).eqNullSafe(
        True
    )
    merge_into_history(layer, feed_df.filter(~is_late))
    return merge_into_history(layer, feed_df.filter(is_late))


def dedupe_by_key(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate demographic rows by respondent, keeping the most complete record when duplicates conflict."""
    return select_most_complete_records(read_table(spark, inputs, "demographic"))


def repair_entity_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write entities deduplicated by respondent, quarantine orphans, and return audit counts for all input rows."""
    return repair_keys(
        Warehouse.fresh(spark).modelled, read_entities(spark, inputs, ANSWER_ENTITIES)
    )


def respondent_wide_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write a wide table with one row per respondent in any entity, keeping answers consistent across duplicates."""
    tables = read_entities(spark, inputs, ANSWER_ENTITIES)
    wide_df = merge_consistent_answers(list(tables.values()))
    return Warehouse.fresh(spark).modelled.replace("respondents", wide_df)
