"""Cleansing jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from tallyfield.plans.cleansing.job import run_cleansing, run_trial
from tallyfield.plans.cleansing.measures import (
    convert_heights_to_inches,
    impute_implausible_measures,
)
from tallyfield.plans.cleansing.recoding import recode_answers
from tallyfield.plans.cleansing.rules import count_changes
from tallyfield.schema import HEALTH_CARE, DEMOGRAPHIC, HEALTH, TOBACCO, Entity
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import Inputs, register_input_table, read_table


def _run_entity_cleansing(
    spark: SparkSession, inputs: Inputs, entity: Entity
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    source = register_input_table(warehouse.modelled, inputs, entity.name)
    return run_cleansing(
        warehouse.modelled, entity, source, warehouse.snapshot_folder
    ).table


def cleanse_demographic(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cleanse demographics into a table, setting nulls and child count outliers to 0 and converting units."""
    return _run_entity_cleansing(spark, inputs, DEMOGRAPHIC)


def cleanse_health_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cleanse health status into a table, filling nulls with 0 and snapshotting the input and output."""
    return _run_entity_cleansing(spark, inputs, HEALTH)


def cleanse_health_care(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cleanse health care access into a table, filling nulls with 0 and snapshotting the input and output."""
    return _run_entity_cleansing(spark, inputs, HEALTH_CARE)


def cleanse_tobacco_use(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cleanse tobacco use into a table, filling nulls with 0 and snapshotting the input and output."""
    return _run_entity_cleansing(spark, inputs, TOBACCO)


def cleanse_trial_run(
    spark: SparkSession, inputs: Inputs, entity: Entity = DEMOGRAPHIC
) -> DataFrame:
    """Cleanse a deterministic 50-row sample of an entity into a separate trial table."""
    warehouse = Warehouse.fresh(spark)
    source = register_input_table(warehouse.modelled, inputs, entity.name)
    return run_trial(
        warehouse.modelled, entity, source, warehouse.snapshot_folder
    ).table


def cleansing_change_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the values changed by each demographic cleansing rule, per state."""
    return count_changes(read_table(spark, inputs, "demographic"), DEMOGRAPHIC)


def metric_height_to_inches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert metric and imperial heights to inches."""
    return convert_heights_to_inches(read_table(spark, inputs, "demographic"))


def repair_implausible_measures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute implausible weights and heights with the median for the same state and sex."""
    return impute_implausible_measures(read_table(spark, inputs, "demographic"))
