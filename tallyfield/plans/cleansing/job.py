"""Shuffle-free cleansing job: snapshot the input, cleanse it, snapshot the output and overwrite the target table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyfield.functions.recodes import Rules
from tallyfield.operators.ranking import first_n_rows
from tallyfield.operators.shaping import round_to_integers
from tallyfield.plans.cleansing.rules import cleanse
from tallyfield.schema import Entity
from tallyfield.session import run_concurrently
from tallyfield.shared import checkpoint
from tallyfield.sources.catalog import Layer, get_bucket_count, is_query, read_source
from tallyfield.sources.snapshots import new_run_folder, write_snapshot

TRIAL_ROWS = 50


@dataclass(frozen=True)
class CleansingRun:
    """Result of a cleansing run: the cleansed table and the paths of the input and output snapshots."""

    table: DataFrame
    input_snapshot: str
    output_snapshot: str


def _read_entity_source(
    layer: Layer, entity: Entity, source: str | DataFrame
) -> DataFrame:
    df = read_source(layer.spark, source) if isinstance(source, str) else source
    return round_to_integers(df.select(*entity.columns)).to(entity.schema)


def run_cleansing(
    layer: Layer,
    entity: Entity,
    source: str | DataFrame,
    snapshot_folder: str,
    target_table: str | None = None,
    own_rules: Rules | None = None,
) -> CleansingRun:
    """Cleanse ``source`` (a table name, SQL query or DataFrame) into ``target_table`` (default ``<entity>_cleansed``).

    The table is overwritten only after both snapshots are written, and earlier snapshots are retained. A query is
    evaluated once, so all three outputs come from the same rows. The target inherits a source table's bucketing.
    Custom rules in ``own_rules`` take precedence over the entity's standard rules.
    """
    source_df = _read_entity_source(layer, entity, source)
    num_buckets = None
    if isinstance(source, str) and is_query(source):
        source_df = checkpoint(source_df)
    elif isinstance(source, str):
        num_buckets = get_bucket_count(layer.spark, source)
    cleansed_df = cleanse(source_df, entity, own_rules).to(entity.schema)
    run_folder = new_run_folder(snapshot_folder)
    snapshots = {f"{run_folder}/input": source_df, f"{run_folder}/output": cleansed_df}
    run_concurrently(
        layer.spark, lambda path: write_snapshot(snapshots[path], path), snapshots
    )
    return CleansingRun(
        layer.replace(target_table or entity.cleansed_name, cleansed_df, num_buckets),
        *snapshots,
    )


def run_trial(
    layer: Layer,
    entity: Entity,
    source: str | DataFrame,
    snapshot_folder: str,
    sample_size: int = TRIAL_ROWS,
    own_rules: Rules | None = None,
) -> CleansingRun:
    """Cleanse the first ``sample_size`` rows by key into ``<entity>_trial``. The full cleansed table is unchanged."""
    sample_df = checkpoint(
        first_n_rows(_read_entity_source(layer, entity, source), sample_size)
    )
    return run_cleansing(
        layer, entity, sample_df, snapshot_folder, f"{entity.name}_trial", own_rules
    )
