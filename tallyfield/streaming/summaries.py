"""Reports that are updated incrementally from streaming input."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfield.functions.answers import is_smoker
from tallyfield.operators.shaping import round_to_integers, union_all
from tallyfield.plans.modelling.corrections import MESSAGE_ORDER
from tallyfield.plans.reports.views import EXCLUDED_CODES
from tallyfield.schema import HEALTH, KEY
from tallyfield.sources.catalog import Layer
from tallyfield.streaming.changes import compute_aggregate_deltas
from tallyfield.streaming.running import deduplicate_stream, start
from tallyfield.streaming.tables import RunningTotals

HEALTH_AVERAGES_VIEW = "current_health_averages"
SMOKING_RATES_VIEW = "rolling_smoking_rates"
SMOKING_REPORT_VIEW = "current_smoking_by_general_health"

# Represents null in streaming state. It matches no answer code and sorts before every timestamp.
_NULL_SENTINEL = -(2**63)


def _newest(messages: pd.DataFrame) -> pd.DataFrame:
    return messages.sort_values(list(MESSAGE_ORDER)).drop_duplicates(
        list(KEY), keep="last"
    )


def _compute_health_sums(messages: pd.DataFrame) -> pd.DataFrame:
    return (
        messages[["_state", *HEALTH.answers]]
        .assign(respondents=1)
        .groupby("_state", as_index=False)
        .sum()
    )


def _compute_smoking_sums(sections: pd.DataFrame) -> pd.DataFrame:
    """Compute smoking sums, weighting each health row by its respondent's tobacco row count to avoid join fan-out."""
    pdf = sections.replace(_NULL_SENTINEL, 0)
    is_tobacco = sections["is_tobacco"].to_numpy() == 1
    smoking_pdf = (
        pdf[is_tobacco]
        .groupby(list(KEY))["smokday2"]
        .agg(pair_count="size", smokday2="sum")
    )
    health_pdf = pdf.loc[
        ~is_tobacco & ~pdf["genhlth"].isin(EXCLUDED_CODES["genhlth"]).to_numpy(),
        [*KEY, "genhlth"],
    ]
    return (
        health_pdf.merge(smoking_pdf, on=list(KEY))
        .groupby(["_state", "genhlth"], as_index=False)
        .sum()
    )


def track_health_averages(
    feed_df: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain mean health codes per state from each respondent's latest message, treating nulls as 0."""
    recorded_at = coalesce(unix_micros("recorded_at"), lit(_NULL_SENTINEL)).alias(
        "recorded_at"
    )
    messages_df = round_to_integers(
        feed_df.select(*KEY, recorded_at, "message_id", *HEALTH.answers)
    ).fillna(0)
    metrics = {
        "respondents": "respondents",
        **{answer: f"{answer} / respondents" for answer in HEALTH.answers},
    }
    totals = RunningTotals(
        layer,
        HEALTH_AVERAGES_VIEW,
        messages_df.select("_state").schema,
        list(metrics),
        metrics,
    )
    deltas_df = compute_aggregate_deltas(
        messages_df, _newest, _compute_health_sums, ["_state"], list(metrics)
    )
    return start(
        deltas_df,
        totals.update,
        layer,
        HEALTH_AVERAGES_VIEW,
        trigger_interval,
        partitions,
    )


def track_smoking_rates(
    feed_df: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain message counts and smoking rates per state over four-week windows starting every Monday, 00:00 UTC."""
    timestamped_df = feed_df.where(col("recorded_at").isNotNull())
    messages_df = round_to_integers(
        timestamped_df.select(
            "message_id", "_state", "recorded_at", is_smoker().alias("smoker")
        )
    )

    def to_window_deltas(df: DataFrame) -> DataFrame:
        # Windows align to 1970-01-01, a Thursday. Epoch seconds keep the date independent of the session time zone.
        window = F.window("recorded_at", "28 days", "7 days", startTime="4 days")
        start_date = date_from_unix_date(
            floor(unix_seconds(window["start"]) / 86_400).cast("int")
        )
        return df.select(
            "_state",
            start_date.alias("period_start"),
            lit(1).alias("messages"),
            col("smoker").isNotNull().cast("int").alias("known"),
            col("smoker").cast("int").alias("smokers"),
        )

    group_schema = to_window_deltas(messages_df).select("_state", "period_start").schema
    metrics = {
        "message_count": "messages",
        "known_rows": "known",
        "smoking_rate": "try_divide(smokers, known)",
    }
    totals = RunningTotals(
        layer,
        SMOKING_RATES_VIEW,
        group_schema,
        ["messages", "known", "smokers"],
        metrics,
    )
    return start(
        to_window_deltas(deduplicate_stream(messages_df)),
        totals.update,
        layer,
        SMOKING_RATES_VIEW,
        trigger_interval,
        partitions,
    )


def track_smoking_report(
    health_df: DataFrame,
    tobacco_df: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the report of smoking by general health from separate health and tobacco streams.

    A stream-stream join would emit every pair of a respondent's rows. Instead, distinct rows from both streams are
    kept in state for future matches, and pairs are counted only for the respondents in each batch.
    """
    sections_df = union_all(
        [health_df, tobacco_df.withColumn("is_tobacco", lit(1).cast("long"))]
    ).fillna(_NULL_SENTINEL)
    group_cols = ["_state", "genhlth"]
    sum_cols = ["pair_count", "smokday2"]
    metrics = {"pair_count": "pair_count", "average_smokday2": "smokday2 / pair_count"}
    totals = RunningTotals(
        layer,
        SMOKING_REPORT_VIEW,
        health_df.select(group_cols).schema,
        sum_cols,
        metrics,
    )
    deltas_df = compute_aggregate_deltas(
        sections_df,
        pd.DataFrame.drop_duplicates,
        _compute_smoking_sums,
        group_cols,
        sum_cols,
    )
    return start(
        deltas_df,
        totals.update,
        layer,
        SMOKING_REPORT_VIEW,
        trigger_interval,
        partitions,
    )
