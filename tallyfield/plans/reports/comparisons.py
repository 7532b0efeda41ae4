"""Comparisons between states. Means treat all codes in the cleansed entities as numeric, including special codes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfield.operators.pairs import paired_means
from tallyfield.operators.shaping import filter_by_states
from tallyfield.operators.summaries import pivot_by_state, summarise
from tallyfield.schema import DEMOGRAPHIC, HEALTH, TOBACCO, Entity
from tallyfield.sources.catalog import Layer


class Comparison(NamedTuple):
    """A state comparison for one entity. ``means`` maps output column names to the answer columns to average."""

    name: str
    entity: Entity
    means: Mapping[str, str]


DEMOGRAPHICS = Comparison(
    "demographics",
    DEMOGRAPHIC,
    {"education": "educa", "income": "income2", "employment": "employ"},
)
HEALTH_STATUS = Comparison(
    "health", HEALTH, {answer: answer for answer in HEALTH.answers}
)
TOBACCO_USE = Comparison(
    "tobacco", TOBACCO, {answer: answer for answer in TOBACCO.answers}
)
COMPARISONS = (DEMOGRAPHICS, HEALTH_STATUS, TOBACCO_USE)


def publish_comparison(
    reporting: Layer, comparison: Comparison, cleansed_df: DataFrame
) -> DataFrame:
    """Write one summary row per state to ``<name>_summary`` and publish the ``compare_<name>`` view over it."""
    summary_table = f"{comparison.name}_summary"
    reporting.replace(
        summary_table, summarise(cleansed_df, "mean", comparison.means, by=["_state"])
    )
    columns = ", ".join(["double(_state) AS state", *comparison.means])
    return reporting.publish(
        f"compare_{comparison.name}",
        f"SELECT {columns} FROM {reporting.qualified(summary_table)}",
    )


def publish_live_comparison(
    reporting: Layer, comparison: Comparison, source: Layer
) -> DataFrame:
    """Publish ``compare_<name>`` directly over a cleansed entity, so the view reflects every state refresh."""
    mean_exprs = ", ".join(
        f"avg({answer}) AS {name}" for name, answer in comparison.means.items()
    )
    cleansed_table = source.qualified(comparison.entity.cleansed_name)
    query = f"SELECT double(_state) AS state, {mean_exprs} FROM {cleansed_table} GROUP BY _state"
    return reporting.publish(f"compare_{comparison.name}", query)


def compare_within_entity(
    df: DataFrame, by: str, means: Mapping[str, str], states: Sequence[int]
) -> DataFrame:
    """Compute one entity's means per ``by`` group, pivoted by state. Keep only groups present in all ``states``."""
    summary_df = summarise(
        filter_by_states(df, states), "mean", means, by=["_state", by]
    )
    return pivot_by_state(summary_df, by, list(means), states)


def compare_across_entities(
    groups_df: DataFrame,
    answers_df: DataFrame,
    by: str,
    means: Mapping[str, str],
    states: Sequence[int],
) -> DataFrame:
    """Like ``compare_within_entity``, but group by a column of one entity and average columns of another."""
    value_columns = {name: col(answer) for name, answer in means.items()}
    summary_df = paired_means(
        filter_by_states(groups_df, states),
        filter_by_states(answers_df, states),
        [by],
        value_columns,
    )
    return pivot_by_state(summary_df, by, list(means), states)
