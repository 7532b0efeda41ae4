"""Report queries that read and cleanse the entity tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyfield.operators.ranking import first_n_rows_per_group
from tallyfield.operators.shaping import filter_by_states
from tallyfield.plans.cleansing.rules import cleanse
from tallyfield.plans.reports import comparisons, views
from tallyfield.plans.reports.inputs import prepare_report_inputs, write_report_inputs
from tallyfield.schema import DEMOGRAPHIC, HEALTH, MODELLED_STATES, TOBACCO, Entity
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import Inputs, read_entities, read_table

LOWEST_DAY_COUNTS = 12


def _cleansed(
    spark: SparkSession, inputs: Inputs, entities: Iterable[Entity]
) -> dict[Entity, DataFrame]:
    return prepare_report_inputs(read_entities(spark, inputs, entities))


def _read_cleansed_entity(
    spark: SparkSession, inputs: Inputs, entity: Entity
) -> DataFrame:
    return cleanse(read_table(spark, inputs, entity.name).distinct(), entity)


def _read_cleansed_for_modelled_states(
    spark: SparkSession, inputs: Inputs, *entities: Entity
) -> Iterable[DataFrame]:
    tables = read_entities(spark, inputs, entities)
    return prepare_report_inputs(
        {entity: filter_by_states(df, MODELLED_STATES) for entity, df in tables.items()}
    ).values()


def _evaluate_report(
    spark: SparkSession, inputs: Inputs, report: views.Report
) -> DataFrame:
    return views.run_report(report, _cleansed(spark, inputs, report.reads))


def _publish_views(
    spark: SparkSession, inputs: Inputs, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Publish views in the given warehouse, or in a new warehouse if ``inputs`` is a folder of tables.

    If the given warehouse lacks a required cleansed table, evaluate the reports without creating views or tables.
    """
    entities = {entity for name in names for entity in views.VIEWS[name].reads}
    if not isinstance(inputs, Warehouse):
        tables, inputs = read_entities(spark, inputs, entities), Warehouse.fresh(spark)
        write_report_inputs(inputs.modelled, tables)
    elif not all(inputs.modelled.has(entity.cleansed_name) for entity in entities):
        return {
            name: _evaluate_report(spark, inputs, views.VIEWS[name]) for name in names
        }
    return views.publish_views(inputs.modelled, inputs.reporting, names)


def _publish_view(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    return _publish_views(spark, inputs, [name])[name]


def _lowest_day_counts(spark: SparkSession, inputs: Inputs, question: str) -> DataFrame:
    report_df = _evaluate_report(
        spark, inputs, views.SmokingByAnswerReport(HEALTH, question)
    )
    return first_n_rows_per_group(
        report_df, ["_state"], [question], LOWEST_DAY_COUNTS
    ).orderBy("_state", question)


def _publish_comparison(
    spark: SparkSession, inputs: Inputs, comparison: comparisons.Comparison
) -> DataFrame:
    cleansed_df = _read_cleansed_entity(spark, inputs, comparison.entity)
    return comparisons.publish_comparison(
        Warehouse.fresh(spark).reporting, comparison, cleansed_df
    )


def publish_report_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the cleansed entities, publish all eight views, and return the union of the six smoking views."""
    return views.build_smoking_overview(_publish_views(spark, inputs, views.VIEWS))


def smoking_by_general_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the mean smoking-frequency code by state and general health level."""
    return _publish_view(spark, inputs, "smoking_by_general_health").orderBy(
        "_state", "genhlth"
    )


def smoking_by_physical_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean smoking-frequency code for each state's twelve lowest counts of poor physical health days."""
    return _lowest_day_counts(spark, inputs, "physhlth")


def smoking_by_mental_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean smoking-frequency code for each state's twelve lowest counts of poor mental health days."""
    return _lowest_day_counts(spark, inputs, "menthlth")


def smoking_by_education(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the mean smoking-frequency code by state and education level."""
    return _publish_view(spark, inputs, "smoking_by_education").orderBy(
        "_state", "educa"
    )


def smoking_spread_by_education(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the sample standard deviation of the smoking-frequency code by state and education level."""
    return views.compute_smoking_stddev(
        *_cleansed(spark, inputs, [DEMOGRAPHIC, TOBACCO]).values(), "educa"
    )


def smoking_by_children(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean smoking-frequency code by state and number of children at home, sorted by state and mean."""
    report_df = _evaluate_report(
        spark, inputs, views.SmokingByAnswerReport(DEMOGRAPHIC, "children")
    )
    return report_df.orderBy("_state", "average_smokday2", "children")


def smoking_in_men(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean smoking-frequency code for men in each state."""
    return _evaluate_report(spark, inputs, views.VIEWS["smoking_in_men"])


def smoking_in_women(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean smoking-frequency code for women in each state."""
    return _evaluate_report(spark, inputs, views.VIEWS["smoking_in_women"])


def smoking_in_men_and_women(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the smoking views for men and women, and return them joined on state."""
    men_df, women_df = _publish_views(
        spark, inputs, ["smoking_in_men", "smoking_in_women"]
    ).values()
    return men_df.join(women_df, "_state")


def income_health_married(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish income bracket and general health for every married respondent."""
    return _publish_view(spark, inputs, "income_health_married")


def income_mental_divorced(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish income bracket and poor mental health days for every divorced respondent."""
    return _publish_view(spark, inputs, "income_mental_divorced")


def compare_demographics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish each state's mean education, income and employment codes."""
    return _publish_comparison(spark, inputs, comparisons.DEMOGRAPHICS)


def compare_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish each state's mean general, physical and mental health codes."""
    return _publish_comparison(spark, inputs, comparisons.HEALTH_STATUS)


def compare_tobacco(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish each state's mean tobacco use codes."""
    return _publish_comparison(spark, inputs, comparisons.TOBACCO_USE)


def income_by_education_states(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the mean income code by education level across the modelled states."""
    demographic_df = _read_cleansed_entity(spark, inputs, DEMOGRAPHIC)
    return comparisons.compare_within_entity(
        demographic_df, "educa", {"average_income2": "income2"}, MODELLED_STATES
    )


def health_by_sex_states(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the mean general, physical and mental health codes by sex across the modelled states."""
    demographic_df, health_df = _read_cleansed_for_modelled_states(
        spark, inputs, DEMOGRAPHIC, HEALTH
    )
    return comparisons.compare_across_entities(
        demographic_df,
        health_df,
        "sex",
        comparisons.HEALTH_STATUS.means,
        MODELLED_STATES,
    )


def smoking_by_income_states(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the mean ever-smoked code by income bracket across the modelled states."""
    demographic_df, tobacco_df = _read_cleansed_for_modelled_states(
        spark, inputs, DEMOGRAPHIC, TOBACCO
    )
    means = {"average_smoke100": "smoke100"}
    return comparisons.compare_across_entities(
        demographic_df, tobacco_df, "income2", means, MODELLED_STATES
    )
