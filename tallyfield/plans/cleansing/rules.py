"""Per-entity cleansing rules and audit counts of the values they change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallyfield.functions import recodes
from tallyfield.functions.recodes import Rules
from tallyfield.operators.shaping import apply_rules
from tallyfield.schema import Entity

# Higher child counts are treated as data entry errors, except for the "none" and "refused" codes.
MAX_CHILDREN = 20
SPECIAL_CHILD_CODES = (88, 99)

QUESTION_RULES = {
    "children": [recodes.zero_above(MAX_CHILDREN, keep=SPECIAL_CHILD_CODES)],
    "weight2": [
        recodes.zero_codes(recodes.MISSING_MEASURE_CODES),
        recodes.KILOGRAMS_TO_POUNDS,
    ],
    "height3": [recodes.FEET_TO_INCHES],
}

# Opt-in conversion for heights in centimetres, which the standard rules leave unchanged.
METRIC_HEIGHT_RULES = {"height3": [recodes.CENTIMETRES_TO_INCHES]}


def get_entity_rules(entity: Entity, own_rules: Rules | None = None) -> Rules:
    """Return the rules for each answer column of an entity, with any custom rules first.

    The standard rules fill every null with 0 and are mutually exclusive.
    """
    return {
        question: [
            *(own_rules or {}).get(question, []),
            recodes.FILL_NULL,
            *QUESTION_RULES.get(question, []),
        ]
        for question in entity.answers
    }


def cleanse(df: DataFrame, entity: Entity, own_rules: Rules | None = None) -> DataFrame:
    """Apply an entity's rules to its answer columns, preserving keys, other columns and the row count."""
    return apply_rules(df, get_entity_rules(entity, own_rules))


def count_changes(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the count and share of each state's rows changed by each rule, per question."""
    change_counts = [
        struct(
            lit(question).alias("question"),
            lit(rule.name).alias("rule_name"),
            count_if(rule.applies(col(question))).alias("changed_rows"),
        )
        for question, rules in get_entity_rules(entity).items()
        for rule in rules
    ]
    return (
        df.groupBy("_state")
        .agg(count("*").alias("state_rows"), array(*change_counts).alias("counts"))
        .select("_state", "state_rows", inline("counts"))
        .filter(col("changed_rows") > 0)
        .withColumn("changed_share", col("changed_rows") / col("state_rows"))
        .drop("state_rows")
    )
