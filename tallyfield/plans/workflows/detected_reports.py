"""Pipeline that publishes smoking reports from CSV files with no declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfield.operators.shaping import round_to_integers, union_with_label
from tallyfield.plans.ingest.detection import load_years_with_inferred_schema
from tallyfield.plans.modelling.entities import union_yearly_tables
from tallyfield.plans.reports.inputs import write_report_inputs
from tallyfield.plans.reports.views import SmokingByAnswerReport, publish_view
from tallyfield.schema import (
    DEMOGRAPHIC,
    ENTITY_ANSWERS,
    HEALTH,
    COLUMN_RENAMES,
    REPORTED_ENTITIES,
    Rename,
)
from tallyfield.sources.catalog import Warehouse

REPORTS = {
    "general_health": SmokingByAnswerReport(HEALTH, "genhlth", counted=True),
    "employment": SmokingByAnswerReport(DEMOGRAPHIC, "employ", counted=True),
}


def build_detected_reports(
    warehouse: Warehouse,
    input_folder: str,
    years: Sequence[int],
    renames: Sequence[Rename] = COLUMN_RENAMES,
) -> DataFrame:
    """Load and union the years with inferred schemas, write the cleansed entities and publish ``smoking_by_<report>``.

    Return the union of both views with the answer column renamed to ``code``. Reruns are idempotent: every table is
    overwritten with the same rows.
    """
    staging, modelled, reporting = warehouse.open()
    yearly_tables = load_years_with_inferred_schema(staging, input_folder, years)
    interviews_df = round_to_integers(
        union_yearly_tables(warehouse.spark, yearly_tables, ENTITY_ANSWERS, renames)
    )
    write_report_inputs(
        modelled,
        {entity: interviews_df.select(*entity.columns) for entity in REPORTED_ENTITIES},
    )
    published_views = {
        name: publish_view(
            modelled, reporting, f"smoking_by_{name}", report
        ).withColumnRenamed(report.question, "code")
        for name, report in REPORTS.items()
    }
    return union_with_label(published_views, "report")
