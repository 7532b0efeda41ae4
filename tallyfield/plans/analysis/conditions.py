"""Prevalence of health conditions by answer, for every question in the codebook."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    try_divide,
)

from tallyfield.functions.names import quoted
from tallyfield.functions.wide import without_whole_stage_codegen
from tallyfield.operators.codebook import Codebook
from tallyfield.operators.colocation import estimate_respondent_partitions
from tallyfield.operators.shaping import aggregate_rows
from tallyfield.plans.ingest.detection import load_years_with_inferred_schema
from tallyfield.plans.modelling.entities import union_yearly_tables
from tallyfield.schema import KEY
from tallyfield.sources.catalog import Layer

CONDITIONS = ("cancer", "diabetes", "highchol")
YES, NO = 1, 2


def prevalence_by_answer(
    interviews: DataFrame, codebook: Codebook, conditions: Sequence[str]
) -> DataFrame:
    """Compute the record count and prevalence per year, condition and substantive codebook entry.

    ``prevalence_ratio`` is relative to the question's other entries. A respondent with duplicate rows counts once for
    each distinct combination of entry and yes/no response.
    """
    flags = {
        f"said_{i}_{code}": quoted(name) == code
        for i, name in enumerate(conditions)
        for code in (YES, NO)
    }
    labelled_df, entry_ids = codebook.entry_ids(interviews)
    entries_array = without_whole_stage_codegen(
        array(*entry_ids.values()).cast("array<long>")
    ).alias("entries")
    flagged_df = labelled_df.select(
        *KEY,
        "survey_year",
        entries_array,
        *(flag.alias(name) for name, flag in flags.items()),
    )
    # Shuffling before the explode is much cheaper than shuffling each answer, but requires no hot respondent keys.
    if num_partitions := estimate_respondent_partitions(
        [interviews], fan_out=len(entry_ids)
    ):
        flagged_df = flagged_df.repartition(num_partitions, *KEY)
    answers_df = flagged_df.withColumn("entry_id", explode(array_compact("entries")))
    deduplicated_df = answers_df.groupBy(*KEY, "survey_year", "entry_id").agg(
        *(bool_or(name).alias(name) for name in flags)
    )

    def build_count_exprs(condition_idx: int) -> dict:
        yes_count, no_count = (
            count_if(f"said_{condition_idx}_{code}") for code in (YES, NO)
        )
        return {"yes": yes_count, "record_count": yes_count + no_count}

    count_exprs = {name: build_count_exprs(i) for i, name in enumerate(conditions)}
    counts_df = aggregate_rows(
        deduplicated_df, ["survey_year", "entry_id"], count_exprs, "health_condition"
    )
    yes_count = col("yes")
    record_count = col("record_count")
    window = Window.partitionBy("survey_year", "health_condition", "question")
    reference_prevalence = try_divide(
        F.sum(yes_count).over(window) - yes_count,
        F.sum(record_count).over(window) - record_count,
    )
    valid_df = counts_df.filter(record_count > 0).join(
        codebook.real_entries(), "entry_id"
    )
    return valid_df.select(
        *(
            "survey_year",
            "health_condition",
            col("question").alias("factor"),
            "entry_id",
            "record_count",
        ),
        (yes_count / record_count).alias("prevalence"),
        try_divide(yes_count / record_count, reference_prevalence).alias(
            "prevalence_ratio"
        ),
    )


def prevalence_from_exports(
    layer: Layer,
    input_folder: str,
    codebook: Codebook,
    conditions: Sequence[str] = CONDITIONS,
) -> DataFrame:
    """Load all years from ``input_folder`` with inferred schemas and return their ``prevalence_by_answer``."""
    tables_by_year = load_years_with_inferred_schema(layer, input_folder)
    columns = {
        column for table in tables_by_year.values() for column in table.columns
    } - {"survey_year"}
    interviews = union_yearly_tables(
        layer.spark, tables_by_year, sorted({*columns, *conditions})
    )
    return prevalence_by_answer(interviews, codebook, conditions)
