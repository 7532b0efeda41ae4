"""The command line: ``python -m tallyfield --warehouse FOLDER COMMAND ...``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfield.operators.codebook import Codebook
from tallyfield.plans import directory
from tallyfield.plans.analysis.conditions import CONDITIONS, prevalence_from_exports
from tallyfield.plans.cleansing.job import run_cleansing, run_trial
from tallyfield.plans.cleansing.rules import METRIC_HEIGHT_RULES
from tallyfield.plans.estimation.samples import write_sample_tables
from tallyfield.plans.ingest.detection import ingest_with_inferred_schema
from tallyfield.plans.ingest.staging import ingest, count_line_outcomes
from tallyfield.plans.modelling import corrections, entities, history
from tallyfield.plans.modelling.key_repair import repair_keys
from tallyfield.plans.quality import answers, keys
from tallyfield.plans.reports.views import publish_views, build_smoking_overview
from tallyfield.plans.workflows.detected_reports import build_detected_reports
from tallyfield.plans.workflows.refresh import refresh_state
from tallyfield.plans.workflows.state_reports import build_state_reports
from tallyfield.schema import (
    ANSWER_ENTITIES,
    ENTITIES,
    MODELLED_STATES,
    MODELLED_YEARS,
    COLUMN_RENAMES,
    Rename,
)
from tallyfield.session import build_session
from tallyfield.sources.catalog import Layer, Warehouse, read_source
from tallyfield.sources.tables import (
    register_input_table,
    read_entities,
    read_table,
    stream_table,
)
from tallyfield.streaming import feed, loading, summaries

Options = argparse.Namespace

_ENTITIES = {entity.name: entity for entity in ANSWER_ENTITIES}
_KEY_CHECKS = {
    "primary": keys.check_primary_keys,
    "foreign": keys.check_foreign_keys,
    "coverage": keys.check_coverage,
}
_STREAMS = (
    "cleanse",
    "latest",
    "alerts",
    "health-averages",
    "smoking-rates",
    "smoking-report",
)


def _read_interviews(warehouse: Warehouse, options: Options) -> DataFrame:
    return read_source(
        warehouse.spark, options.source or warehouse.staging.qualified("interviews")
    )


def _ingest(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load yearly CSV files into staging, replacing those years."""
    if options.detect:
        return ingest_with_inferred_schema(
            warehouse.staging, options.input, options.years
        )
    return count_line_outcomes(
        ingest(warehouse.staging, options.input, options.years).lines()
    )


def _model(warehouse: Warehouse, options: Options) -> DataFrame:
    """Cut staged interviews into the five entity tables."""
    if options.detected:
        yearly = {
            year: warehouse.staging.read(f"interviews_{year}") for year in options.years
        }
        interviews = entities.union_yearly_tables(warehouse.spark, yearly)
    else:
        interviews = _read_interviews(warehouse, options)
    entities.model_entities(
        warehouse.modelled, interviews, options.states, options.years
    )
    return warehouse.modelled.read(entities.KEY_REPORT_TABLE)


def _rebuild(warehouse: Warehouse, options: Options) -> DataFrame:
    """Drop the entity tables and rebuild them without exact repeats from a folder of entity tables."""
    return entities.rebuild_deduplicated(
        warehouse.modelled, read_entities(warehouse.spark, options.data, ENTITIES)
    )


def _cleanse(warehouse: Warehouse, options: Options) -> DataFrame:
    """Cleanse an entity into its own table, with snapshots before and after."""
    layer = warehouse.modelled
    entity = _ENTITIES[options.entity]
    source = options.source or layer.qualified(entity.name)
    snapshots = options.snapshots or f"{warehouse.snapshot_folder}/{entity.name}"
    own_rules = METRIC_HEIGHT_RULES if options.metric_heights else None
    if options.trial is not None:
        return run_trial(
            layer, entity, source, snapshots, options.trial, own_rules
        ).table
    return run_cleansing(
        layer, entity, source, snapshots, options.target, own_rules
    ).table


def _check(warehouse: Warehouse, options: Options) -> DataFrame:
    """Check the keys of the modelled entity tables."""
    return _KEY_CHECKS[options.keys](
        read_entities(warehouse.spark, warehouse, ENTITIES)
    )


def _repair(warehouse: Warehouse, options: Options) -> DataFrame:
    """Publish <entity>_keyed, with one row per respondent and no orphans, from the modelled entity tables."""
    return repair_keys(
        warehouse.modelled, read_entities(warehouse.spark, warehouse, ANSWER_ENTITIES)
    )


def _sample(warehouse: Warehouse, options: Options) -> DataFrame:
    """Store all modelled rows of a random share of each state's respondents in <entity>_sample."""
    tables = read_entities(warehouse.spark, warehouse, ANSWER_ENTITIES)
    return write_sample_tables(warehouse.modelled, tables, options.one_in, options.seed)


def _attach(warehouse: Warehouse, options: Options) -> DataFrame:
    """Make the codebook or the feed in a folder of tables known to the warehouse, without copying it."""
    warehouse.staging.drop(options.table)
    return warehouse.spark.table(
        register_input_table(warehouse.staging, options.data, options.table)
    )


def _quarantine(warehouse: Warehouse, options: Options) -> DataFrame:
    """Split staged interviews into valid and quarantined ones by the codebook."""
    codebook = Codebook(
        read_table(warehouse.spark, options.data or warehouse, "codebook")
    )
    screened = answers.quarantine(
        warehouse.staging, _read_interviews(warehouse, options), codebook
    )
    return screened.quarantined.groupBy("bad_questions").count()


def _merge(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the interview feed into <entity>_merged, which starts from the staged interviews."""
    layer = warehouse.modelled
    table = f"{options.entity}_merged"
    if not layer.has(table):
        corrections.write_merge_target(
            layer,
            table,
            _read_interviews(warehouse, options),
            _ENTITIES[options.entity],
        )
    messages = read_table(warehouse.spark, options.data or warehouse, "interview_feed")
    return corrections.merge_feed(layer, table, messages).groupBy("origin").count()


def _history(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the interview feed into interview_history, which keeps every version of each respondent's answers."""
    messages = read_table(warehouse.spark, options.data or warehouse, "interview_feed")
    return history.merge_into_history(warehouse.modelled, messages)


def _publish(warehouse: Warehouse, options: Options) -> DataFrame:
    """Create or replace the eight report views over the cleansed tables."""

    def layer(name: str | None, default: Layer) -> Layer:
        own = {known.name: known for known in warehouse.open()}
        return own.get(name or default.name) or Layer(
            warehouse.spark, name, f"{warehouse.root}/{name}"
        )

    source = layer(options.source_layer, warehouse.modelled)
    return build_smoking_overview(
        publish_views(source, layer(options.reporting_layer, warehouse.reporting))
    )


def _refresh(warehouse: Warehouse, options: Options) -> DataFrame:
    """Refresh one state from CSV files to cleansed tables, skipping steps that are up to date."""
    refresh = refresh_state(
        warehouse, options.input, options.state, options.years, rebuild=options.rebuild
    )
    return entities.union_entities(refresh.cleansed).groupBy("entity").count()


def _compare(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the whole chain from CSV files to the published state comparisons."""
    return build_state_reports(warehouse, options.input, options.states, options.years)


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Take CSV files with any columns through detected tables and cleansing to two published smoking reports."""
    renames = (
        [Rename(old, new, int(year)) for old, new, year in options.rename]
        if options.rename
        else COLUMN_RENAMES
    )
    return build_detected_reports(warehouse, options.input, options.years, renames)


def _conditions(warehouse: Warehouse, options: Options) -> DataFrame:
    """Relate yes-or-no conditions in CSV files with any columns to every question of the codebook."""
    codebook = Codebook(
        read_table(warehouse.spark, options.data or warehouse, "codebook")
    )
    return prevalence_from_exports(
        warehouse.staging, options.input, codebook, options.conditions
    )


def _watch(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load CSV files into staging as they land."""
    loading.start_file_ingest_stream(
        warehouse.staging, options.input, options.every
    ).awaitTermination()
    return loading.read_ledger(warehouse.staging)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Keep a table or report current from the files that arrive in a folder of tables."""
    spark = warehouse.spark
    modelled = warehouse.modelled
    reporting = warehouse.reporting
    how = options.every, options.partitions

    def arriving(name: str = "interview_feed") -> DataFrame:
        return stream_table(spark, options.data, name)

    match options.job:
        case "cleanse":
            query = feed.start_cleansing_stream(arriving(), modelled, *how)
        case "latest":
            query = feed.start_upsert_stream(arriving(), modelled, *how)
        case "alerts":
            codebook = Codebook(read_table(spark, options.data, "codebook"))
            query = feed.start_alert_stream(arriving(), codebook, reporting, *how)
        case "health-averages":
            query = summaries.track_health_averages(arriving(), reporting, *how)
        case "smoking-rates":
            query = summaries.track_smoking_rates(arriving(), reporting, *how)
        case _:
            query = summaries.track_smoking_report(
                arriving("health_status"), arriving("tobacco_use"), reporting, *how
            )
    query.awaitTermination()


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a ready-made check, report or analysis on the warehouse's tables."""
    result = directory.get_all_queries()[options.query](
        warehouse.spark, options.data or warehouse
    )
    return (
        warehouse.reporting.replace(options.store_as, result)
        if options.store_as
        else result
    )


def _format_query_list() -> str:
    lines = []
    for topic in directory.TOPICS:
        queries = directory.get_topic_queries(topic)
        lines += [
            "",
            f"{topic}:",
            *[f"  {name}\n      {query.__doc__}" for name, query in queries.items()],
        ]
    return "\n".join(lines)


def _show(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a table, a view or the result of a SQL query."""
    return read_source(warehouse.spark, options.source)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfield", description="Jobs over a warehouse of health interviews."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the three layers"
    )
    parser.add_argument(
        "--name", default="tallyfield", help="how the layers' database names begin"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows of the outcome to print; 0 for none",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "--input": {
            "required": True,
            "help": "a folder with one folder of CSV files per year",
        },
        "--data": {
            "help": "a folder of Parquet input tables to read instead of the warehouse's own"
        },
        "--source": {
            "help": "a table name or SQL query to read instead of the warehouse's own table"
        },
        "--states": {"type": int, "nargs": "+", "default": MODELLED_STATES},
        "--years": {"type": int, "nargs": "+", "default": MODELLED_YEARS},
        "--every": {
            "help": "keep running with this interval, such as '5 minutes'; by default stop when all is read"
        },
        "entity": {"choices": _ENTITIES},
    }
    required_data = {"required": True, "help": "a folder of Parquet input tables"}

    def command(job, *arguments: str, **presentation) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__.lstrip("_"),
            help=job.__doc__,
            description=job.__doc__,
            **presentation,
        )
        own.set_defaults(run=job)
        for argument in arguments:
            own.add_argument(argument, **shared[argument])
        return own

    load = command(_ingest, "--input", "--years")
    load.set_defaults(years=None)
    load.add_argument(
        "--detect",
        action="store_true",
        help="keep all columns with detected types, a table per year",
    )
    model = command(_model, "--source", "--states", "--years")
    model.add_argument(
        "--detected",
        action="store_true",
        help="read the yearly tables of ingest --detect",
    )
    command(_rebuild).add_argument("--data", **required_data)
    cleanse = command(_cleanse, "entity", "--source")
    cleanse.add_argument("--snapshots", help="the folder for the snapshots of all runs")
    cleanse.add_argument(
        "--metric-heights",
        action="store_true",
        help="convert heights in centimetres to inches too",
    )
    destination = cleanse.add_mutually_exclusive_group()
    destination.add_argument(
        "--target", help="the table to replace instead of <entity>_cleansed"
    )
    destination.add_argument(
        "--trial",
        type=int,
        metavar="ROWS",
        help="cleanse only so many rows, into <entity>_trial",
    )
    command(_check).add_argument("keys", choices=_KEY_CHECKS)
    command(_repair)
    sample = command(_sample)
    sample.add_argument(
        "--one-in", type=int, default=10, help="draw one of so many respondents"
    )
    sample.add_argument(
        "--seed", type=int, default=0, help="another seed draws other respondents"
    )
    attach = command(_attach)
    attach.add_argument("table", choices=("codebook", "interview_feed"))
    attach.add_argument("--data", **required_data)
    command(_quarantine, "--data", "--source")
    command(_merge, "entity", "--data", "--source")
    command(_history, "--data")
    publish = command(_publish)
    publish.add_argument(
        "--source-layer",
        help="the database of the cleansed tables, if not the warehouse's own",
    )
    publish.add_argument(
        "--reporting-layer",
        help="the database for the views, if not the warehouse's own",
    )
    refresh = command(_refresh, "--input", "--years")
    refresh.add_argument("--state", type=int, required=True)
    refresh.add_argument(
        "--rebuild", action="store_true", help="run finished steps too"
    )
    command(_compare, "--input", "--states", "--years")
    renamed = {
        "nargs": 3,
        "action": "append",
        "metavar": ("OLD", "NEW", "YEAR"),
        "help": "a new name from YEAR on",
    }
    command(_report, "--input", "--years").add_argument("--rename", **renamed)
    command(_conditions, "--input", "--data").add_argument(
        "--conditions", nargs="+", default=CONDITIONS
    )
    command(_watch, "--input", "--every")
    stream = command(_stream, "--every")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--partitions",
        type=int,
        help="how many partitions the state has; fixed at the first start",
    )
    stream.add_argument("--data", **required_data)
    query = command(
        _query,
        "--data",
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "query",
        choices=directory.get_all_queries(),
        metavar="QUERY",
        help="one of those listed below",
    )
    query.add_argument(
        "--store-as",
        metavar="TABLE",
        help="replace this table of the reporting layer with the result",
    )
    command(_show).add_argument("source", help="a table name or SQL query")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its outcome."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyfield").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.warehouse, options.name)
    warehouse.open()
    outcome = options.run(warehouse, options)
    if outcome is not None and options.rows:
        outcome.show(options.rows, truncate=False)
