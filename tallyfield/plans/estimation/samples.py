"""Sample respondents with all their entity rows, preserving referential integrity for joins in trial runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyfield.operators.copies import count_rows_per_key
from tallyfield.operators.joins import Cohort
from tallyfield.operators.sampling import (
    sample_stratified_exact,
    filter_by_sample_threshold,
)
from tallyfield.schema import DEMOGRAPHIC, KEY, Entity
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Layer


def write_sample_tables(
    layer: Layer, tables: Mapping[Entity, DataFrame], one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample demographic respondents, stratified by state, and overwrite ``<entity>_sample`` with their rows.

    Returns each sampled respondent with their sampling weight and a count of written rows under each entity's name.
    """
    sample_df = layer.replace(
        "sampled_respondents",
        sample_stratified_exact(tables[DEMOGRAPHIC], "_state", "seqno", one_in_n, seed),
    )
    candidates = dict(
        zip(
            tables,
            filter_by_sample_threshold(
                list(tables.values()), sample_df, "_state", "seqno", seed
            ),
        )
    )
    cohort = Cohort(sample_df)

    def write_entity(entity: Entity) -> DataFrame:
        return layer.replace(
            f"{entity.name}_sample", cohort.split(candidates[entity]).members
        )

    tables_by_name = {
        entity.name: df
        for entity, df in run_concurrently(layer.spark, write_entity, tables).items()
    }
    return sample_df.join(count_rows_per_key(tables_by_name), list(KEY)).select(
        *sample_df.columns, *tables_by_name
    )
