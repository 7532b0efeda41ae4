"""Report inputs. Exact duplicates are dropped before cleansing, so rows differing only by null versus 0 are kept."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyfield.operators.colocation import (
    deduplicate_partitioned_by_respondent,
    deduplicate_for_join,
    estimate_respondent_partitions,
)
from tallyfield.plans.cleansing.rules import cleanse
from tallyfield.schema import Entity
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Layer


def prepare_report_inputs(
    tables: Mapping[Entity, DataFrame],
) -> dict[Entity, DataFrame]:
    """Deduplicate and cleanse entity tables for a single report that joins them."""
    return {
        entity: cleanse(df, entity)
        for entity, df in zip(tables, deduplicate_for_join(*tables.values()))
    }


def write_report_inputs(layer: Layer, tables: Mapping[Entity, DataFrame]) -> None:
    """Overwrite each entity's cleansed table. Bucketing, where possible, lets the views avoid shuffling its rows."""
    num_buckets = estimate_respondent_partitions(tables.values())

    def write_entity(entity: Entity) -> None:
        layer.replace(
            entity.cleansed_name,
            cleanse(
                deduplicate_partitioned_by_respondent(tables[entity], num_buckets),
                entity,
            ),
            num_buckets,
        )

    run_concurrently(layer.spark, write_entity, tables)
