"""Measures of association between answers, computed for many pairs of questions in one pass."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
    stack,
    try_divide,
    when,
)

from tallyfield.functions.answers import bad_health_flags, valid
from tallyfield.functions.moments import comoment
from tallyfield.operators.shaping import aggregate_rows, literal_rows, melt, union_all

RISK_FACTORS = (
    "smoke100",
    "smokday2",
    "usenow3",
    "seatbelt",
    "hlthpln1",
    "educa",
    "income2",
)
ORDINAL_QUESTIONS = (
    "age",
    "educa",
    "income2",
    "genhlth",
    "children",
    "physhlth",
    "menthlth",
    "poorhlth",
)


def factor_associations(
    interviews: DataFrame, factors: Sequence[str] = RISK_FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each factor and each of three binary health outcomes."""
    outcomes = bad_health_flags()
    flags = {f"bad_{name}": flag for name, flag in outcomes.items()}
    codes_df = melt(
        interviews.withColumns(flags),
        list(flags),
        {name: valid(name) for name in factors},
        "factor",
        "code",
    )
    counts = {
        name: {"rows": count(f"bad_{name}"), "bad": count_if(f"bad_{name}")}
        for name in outcomes
    }
    crosstabs = aggregate_rows(
        codes_df.dropna(subset=["code"]), ["factor", "code"], counts, "outcome"
    ).filter("rows > 0")

    crosstab_window = Window.partitionBy("factor", "outcome")
    rate = F.sum("bad").over(crosstab_window) / F.sum("rows").over(crosstab_window)
    # For a binary outcome, a code's two cells sum to this single term. It is null if only one class occurs.
    chi_square_term = try_divide(
        (col("bad") - col("rows") * rate) ** 2, col("rows") * rate * (1 - rate)
    )
    placeholder_rows = [
        (factor, outcome, 0) for factor in factors for outcome in outcomes
    ]
    degrees_of_freedom = when(count("term") >= 2, count("term") - 1)
    chi_square = when(degrees_of_freedom.isNotNull(), F.sum("term"))
    placeholders_df = literal_rows(
        crosstabs.sparkSession, placeholder_rows, "factor", "outcome", "rows"
    )
    return (
        union_all([crosstabs.withColumn("term", chi_square_term), placeholders_df])
        .groupBy("factor", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            chi_square.alias("chi_square"),
            degrees_of_freedom.alias("degrees_of_freedom"),
            sqrt(try_divide(chi_square, F.sum("rows"))).alias("cramers_v"),
        )
    )


def correlations_by_year(
    interviews: DataFrame, questions: Sequence[str] = ORDINAL_QUESTIONS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of questions per year, using pairwise-complete rows."""
    pairs = list(combinations(sorted(questions), 2))
    answers_df = interviews.select(
        "survey_year", *[valid(question).alias(question) for question in questions]
    )
    stack_args = [arg for i, pair in enumerate(pairs) for arg in (lit(i), *pair)]
    both_answered = col("a").isNotNull() & col("b").isNotNull()
    a = when(both_answered, col("a"))
    b = when(both_answered, col("b"))

    def compute_comoment(x: Column, y: Column) -> Column:
        return comoment(count_if(both_answered), F.sum(x), F.sum(y), F.sum(x * y))

    return (
        answers_df.select(
            "survey_year", stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b")
        )
        .groupBy("survey_year", "pair")
        .agg(
            get(lit([first for first, _ in pairs]), "pair").alias("question_a"),
            get(lit([second for _, second in pairs]), "pair").alias("question_b"),
            count_if(both_answered).alias("row_count"),
            try_divide(
                compute_comoment(a, b),
                sqrt(compute_comoment(a, a) * compute_comoment(b, b)),
            ).alias("correlation"),
        )
        .drop("pair")
    )
