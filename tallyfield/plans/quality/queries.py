"""Data quality checks over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from tallyfield.operators.colocation import estimate_respondent_partitions
from tallyfield.operators.copies import find_conflicting_duplicates
from tallyfield.operators.shaping import round_to_integers
from tallyfield.plans.modelling.entities import union_entities, unite_years
from tallyfield.plans.quality import discovery, keys
from tallyfield.schema import ANSWER_ENTITIES, ENTITIES
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import (
    Inputs,
    read_distinct_interviews,
    read_entities,
    read_table,
)

CANDIDATE_KEYS = (("seqno",), ("_psu",), ("_state", "seqno"))
JOIN_KEY_PROBES = (
    keys.JoinKeyProbe("asthnow", 2011, 2015),
    keys.JoinKeyProbe("pregnant", 2012, 2013),
    keys.JoinKeyProbe("lastsmk2", 2011, 2014),
)


def primary_key_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether the respondent number is a primary key of each entity table within each state."""
    return keys.check_primary_keys(read_entities(spark, inputs, ENTITIES))


def foreign_key_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check that health, care and tobacco rows have a demographic parent, counting matches and orphans per state."""
    return keys.check_foreign_keys(read_entities(spark, inputs, ANSWER_ENTITIES))


def key_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report respondent coverage for each entity table. Low coverage often indicates a missing year."""
    return keys.check_coverage(read_entities(spark, inputs, ENTITIES))


def candidate_key_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which candidate keys, if any, uniquely identify rows in each year's nationwide staging data."""
    return keys.profile_candidate_keys(
        read_table(spark, inputs, "interviews"), CANDIDATE_KEYS
    )


def null_key_probe(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate three answer columns as join keys between survey years by counting null and unmatched rows."""
    return keys.probe_join_keys(
        read_table(spark, inputs, "interviews"), JOIN_KEY_PROBES
    )


def conflicting_copies_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report respondents whose records conflict, and in which columns. Dropping exact duplicates cannot fix these."""
    tables = read_entities(spark, inputs, ANSWER_ENTITIES)
    num_partitions = estimate_respondent_partitions(tables.values())
    return union_entities(
        {
            entity: find_conflicting_duplicates(df, num_partitions)
            for entity, df in tables.items()
        }
    )


def discover_table_relationships(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer the join columns between entity tables and the cardinality of each relationship."""
    return discovery.infer_table_relationships(
        {entity.name: read_table(spark, inputs, entity.name) for entity in ENTITIES}
    )
