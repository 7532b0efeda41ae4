"""Examples of individual cleansing rules, per-entity rule sets, and the cleansing job on alternative sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfield.functions import recodes
from tallyfield.functions.answers import NONE_CODE
from tallyfield.operators.shaping import apply_rules, round_to_integers
from tallyfield.plans.cleansing.job import run_cleansing
from tallyfield.plans.cleansing.queries import cleanse_trial_run
from tallyfield.plans.cleansing.rules import QUESTION_RULES, cleanse
from tallyfield.schema import HEALTH_CARE, DEMOGRAPHIC, HEALTH, TOBACCO
from tallyfield.sources.catalog import Warehouse
from tallyfield.sources.tables import Inputs, register_input_table, read_table


def _select_raw_and_recoded(
    spark: SparkSession, inputs: Inputs, question: str, *rules: recodes.Rule
) -> DataFrame:
    recoded = recodes.recode(col(question), rules).alias("recoded")
    return read_table(spark, inputs, "demographic").select(
        "seqno", "_state", question, recoded
    )


def cast_to_integer(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Round every numeric column of the staged interviews to a BIGINT."""
    return round_to_integers(read_table(spark, inputs, "interviews"))


def fill_missing(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill null demographic answers with 0 without applying any other rule."""
    rules = {question: [recodes.FILL_NULL] for question in DEMOGRAPHIC.answers}
    return apply_rules(read_table(spark, inputs, "demographic"), rules)


def reset_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return raw and recoded child counts, with nulls and outliers set to 0."""
    return _select_raw_and_recoded(
        spark, inputs, "children", recodes.FILL_NULL, *QUESTION_RULES["children"]
    )


def zero_sentinels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return raw and recoded weights, with nulls and sentinel codes (unknown, refused) set to 0."""
    sentinel_rule = recodes.zero_codes(recodes.MISSING_MEASURE_CODES)
    return _select_raw_and_recoded(
        spark, inputs, "weight2", recodes.FILL_NULL, sentinel_rule
    )


def weight_to_pounds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return raw and recoded weights, with kilograms converted to pounds. Nulls and other values are unchanged."""
    return _select_raw_and_recoded(
        spark, inputs, "weight2", recodes.KILOGRAMS_TO_POUNDS
    )


def height_to_inches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return raw and recoded heights, with feet converted to inches and nulls set to 0."""
    return _select_raw_and_recoded(
        spark, inputs, "height3", recodes.FILL_NULL, recodes.FEET_TO_INCHES
    )


def apply_row_rules(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply custom rules to the health entity: map "no bad days" to 0, and unknown or refused to null."""
    rules = [
        recodes.zero_codes([NONE_CODE]),
        recodes.Rule("withheld", lambda days: days.isin(77, 99), lambda _: lit(None)),
    ]
    return apply_rules(
        read_table(spark, inputs, "health_status"),
        {"physhlth": rules, "menthlth": rules},
    )


def clean_demographic(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cleansed demographic rows without writing any output."""
    return cleanse(read_table(spark, inputs, DEMOGRAPHIC.name), DEMOGRAPHIC)


def clean_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cleansed health rows without writing any output."""
    return cleanse(read_table(spark, inputs, HEALTH.name), HEALTH)


def clean_care(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cleansed health care rows without writing any output."""
    return cleanse(read_table(spark, inputs, HEALTH_CARE.name), HEALTH_CARE)


def clean_tobacco(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cleansed tobacco rows without writing any output."""
    return cleanse(read_table(spark, inputs, TOBACCO.name), TOBACCO)


def cleanse_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the cleansing job on a SQL query that selects the tobacco columns directly from staging."""
    warehouse = Warehouse.fresh(spark)
    source = f"SELECT {', '.join(TOBACCO.columns)} FROM {register_input_table(warehouse.staging, inputs, 'interviews')}"
    return run_cleansing(
        warehouse.modelled, TOBACCO, source, warehouse.snapshot_folder
    ).table


def cleanse_sample_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the health care cleansing job on a deterministic 50-row sample."""
    return cleanse_trial_run(spark, inputs, HEALTH_CARE)
