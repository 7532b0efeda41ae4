"""Recode answers with a user-supplied codebook so that sentinel codes are not treated as numeric values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyfield.functions.recodes import to_integer
from tallyfield.functions.wide import without_whole_stage_codegen
from tallyfield.operators.codebook import Codebook
from tallyfield.operators.shaping import round_to_integers
from tallyfield.schema import HEALTH_CARE, HEALTH, TOBACCO

RECODED_QUESTIONS = (
    *("age", "sex", "marital", "educa", "children", "income2"),
    *HEALTH.answers,
    "poorhlth",
    *HEALTH_CARE.answers,
    *TOBACCO.answers,
)


def recode_answers(
    interviews: DataFrame,
    codebook: Codebook,
    questions: Sequence[str] = RECODED_QUESTIONS,
) -> DataFrame:
    """Keep valid answers, map "none" to 0, and map unknown, refused and unlisted codes to null."""
    labelled_df, code_kinds = codebook.kinds(interviews, questions)
    recoded_cols = [
        when(kind == "answer", to_integer(col(question)))
        .when(kind == "none", 0)
        .alias(question)
        for question, kind in code_kinds.items()
    ]
    year = without_whole_stage_codegen(col("survey_year")).alias("survey_year")
    return round_to_integers(labelled_df.select("seqno", "_state", year, *recoded_cols))
