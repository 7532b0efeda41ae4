"""End-to-end pipeline for multiple states: ingest, model, cleanse, validate keys and publish comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from tallyfield.plans.cleansing.job import run_cleansing
from tallyfield.plans.ingest.staging import ingest
from tallyfield.plans.modelling.entities import KEY_REPORT_TABLE, model_entities
from tallyfield.plans.quality.keys import check_foreign_keys
from tallyfield.plans.reports.comparisons import COMPARISONS, publish_comparison
from tallyfield.schema import ANSWER_ENTITIES, REPORTED_ENTITIES, Entity
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Warehouse

FOREIGN_KEY_REPORT_TABLE = "entity_foreign_keys"


def build_state_reports(
    warehouse: Warehouse,
    input_folder: str,
    states: Sequence[int],
    years: Sequence[int],
    allow_missing: bool = False,
) -> DataFrame:
    """Run the pipeline and return the result of ``read_state_overview``. Reruns overwrite every table idempotently.

    Key check results are written to ``entity_keys`` and ``entity_foreign_keys``; a failed check does not abort the run.
    """
    staging, modelled, reporting = warehouse.open()
    interviews = ingest(staging, input_folder, years, allow_missing).interviews()
    model_entities(modelled, interviews, states, years)

    def cleanse_and_compare(entity: Entity) -> DataFrame:
        snapshot_folder = f"{warehouse.snapshot_folder}/{entity.name}"
        cleansed_df = run_cleansing(
            modelled, entity, modelled.qualified(entity.name), snapshot_folder
        ).table
        for comparison in COMPARISONS:
            if comparison.entity == entity:
                publish_comparison(reporting, comparison, cleansed_df)
        return cleansed_df

    cleansed_by_entity = run_concurrently(
        warehouse.spark, cleanse_and_compare, ANSWER_ENTITIES
    )
    modelled.replace(FOREIGN_KEY_REPORT_TABLE, check_foreign_keys(cleansed_by_entity))
    return read_state_overview(warehouse)


def read_state_overview(warehouse: Warehouse) -> DataFrame:
    """Return one row per state from the stored results: respondent count, key uniqueness and all comparison means."""
    overview_df = (
        warehouse.modelled.read(KEY_REPORT_TABLE)
        .filter(col("entity").isin([entity.name for entity in REPORTED_ENTITIES]))
        .groupBy("_state")
        .agg(
            F.max("key_count").alias("respondents"),
            bool_and("is_unique").alias("keys_unique"),
        )
    )
    for comparison in COMPARISONS:
        means_df = warehouse.reporting.read(f"compare_{comparison.name}")
        overview_df = overview_df.join(
            means_df, overview_df["_state"] == means_df["state"]
        ).drop("state")
    return overview_df
