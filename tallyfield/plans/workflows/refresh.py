"""Restartable incremental refresh of one state: load the years whose files changed, then model and cleanse each entity.

All states share one staging table. Each state has its own entity tables, such as ``health_status_of_25``. The views
``<entity>``, ``<entity>_cleansed`` and ``compare_<name>`` cover all states that have been refreshed so far.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyfield.operators.colocation import estimate_respondent_partitions
from tallyfield.plans.cleansing.job import run_cleansing
from tallyfield.plans.ingest.staging import LINES_TABLE, Staging
from tallyfield.plans.modelling.entities import model_entity, select_modelled_rows
from tallyfield.plans.reports.comparisons import COMPARISONS, publish_live_comparison
from tallyfield.schema import REPORTED_ENTITIES, Entity
from tallyfield.session import run_concurrently
from tallyfield.sources.catalog import Layer, Warehouse
from tallyfield.sources.deliveries import Deliveries

log = logging.getLogger(__name__)

RUNS_TABLE = "refresh_runs"
_NO_FILES = "no files"


@dataclass(frozen=True)
class Refresh:
    """Result of a refresh run: the state's cleansed tables, the years loaded and the entity tables built."""

    cleansed: dict[Entity, DataFrame]
    years_loaded: list[int]
    built: list[str]


def _record_refresh_run(layer: Layer, state: int, years_loaded: Sequence[int]) -> None:
    layer.declare(
        RUNS_TABLE,
        StructType.fromDDL("_state long, years_loaded array<long>, run_no long"),
        ["run_no"],
    )
    run_no = (
        len(layer.spark.sql(f"SHOW PARTITIONS {layer.qualified(RUNS_TABLE)}").collect())
        + 1
    )
    run_columns = {
        "_state": lit(state),
        "years_loaded": lit(years_loaded).cast("array<long>"),
        "run_no": lit(run_no),
    }
    layer.replace_partitions(
        RUNS_TABLE, layer.spark.range(1, numPartitions=1).withColumns(run_columns)
    )


def _publish_all_states(layer: Layer, name: str) -> None:
    state_queries = (
        f"SELECT * FROM {layer.qualified(table)}"
        for table in layer.names(f"{name}_of_*")
        if table[-1].isdigit()
    )
    layer.publish(name, " UNION ALL ".join(state_queries))


def refresh_state(
    warehouse: Warehouse,
    input_folder: str,
    state: int,
    years: Sequence[int],
    entities: Sequence[Entity] = REPORTED_ENTITIES,
    rebuild: bool = False,
    allow_missing: bool = False,
) -> Refresh:
    """Refresh a state's tables from a delivery folder, and record the years loaded in ``refresh_runs``.

    Each staged year and each table is tagged with a fingerprint of its input. A rerun skips those whose fingerprint
    still matches, unless ``rebuild`` is set; changing the files or years invalidates the fingerprint. If a step fails,
    that entity's remaining steps are skipped, the other entities finish, and the exception is re-raised.
    """
    deliveries = Deliveries(warehouse.spark, input_folder)
    staging = Staging(warehouse.staging)
    modelled = warehouse.modelled
    reporting = warehouse.reporting
    if any(
        modelled.has(entity.name) and not modelled.is_view(entity.name)
        for entity in entities
    ):
        raise ValueError(
            f"{modelled.name} was modelled for all its states at once, and cannot be refreshed by state."
        )
    if not allow_missing:
        deliveries.require(years)
    fingerprints = dict.fromkeys(sorted(years), _NO_FILES) | deliveries.fingerprints(
        years
    )
    loaded_fingerprints = staging.layer.yearly_stamps(LINES_TABLE)
    changed_fingerprints = {
        year: fingerprint
        for year, fingerprint in fingerprints.items()
        if rebuild or fingerprint != loaded_fingerprints.get(year)
    }
    if changed_fingerprints:
        staging.load(deliveries, list(changed_fingerprints), allow_missing)
    years_loaded = [
        year
        for year, fingerprint in changed_fingerprints.items()
        if fingerprint != _NO_FILES
    ]
    _record_refresh_run(staging.layer, state, years_loaded)
    staging.layer.stamp(LINES_TABLE, changed_fingerprints)

    tables = {
        entity: [f"{name}_of_{state}" for name in (entity.name, entity.cleansed_name)]
        for entity in entities
    }
    source_fingerprint = "; ".join(
        f"{year}: {fingerprint}" for year, fingerprint in fingerprints.items()
    )
    stale_tables = [
        table
        for entity_tables in tables.values()
        for table in entity_tables
        if rebuild or not modelled.is_stamped(table, source_fingerprint)
    ]
    state_df = select_modelled_rows(staging.interviews(), [state], years)
    num_buckets = estimate_respondent_partitions([state_df]) if stale_tables else None

    def build_if_stale(table: str, build: Callable[[], object]) -> None:
        if table in stale_tables:
            log.info("Building %s", modelled.qualified(table))
            build()
            modelled.stamp(table, source_fingerprint)

    def model_and_cleanse(entity: Entity) -> DataFrame:
        (raw_table, cleansed_table), snapshot_folder = (
            tables[entity],
            f"{warehouse.snapshot_folder}/{entity.name}",
        )
        build_if_stale(
            raw_table,
            lambda: model_entity(modelled, state_df, entity, num_buckets, raw_table),
        )
        build_if_stale(
            cleansed_table,
            lambda: run_cleansing(
                modelled,
                entity,
                modelled.qualified(raw_table),
                snapshot_folder,
                cleansed_table,
            ),
        )
        for name in (entity.name, entity.cleansed_name):
            _publish_all_states(modelled, name)
        for comparison in COMPARISONS:
            if comparison.entity == entity:
                publish_live_comparison(reporting, comparison, modelled)
        return modelled.read(cleansed_table)

    return Refresh(
        run_concurrently(warehouse.spark, model_and_cleanse, entities),
        years_loaded,
        stale_tables,
    )
