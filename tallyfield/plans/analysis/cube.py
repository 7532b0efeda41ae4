"""Poor health and uninsured rates by state, year, sex and education, with all subtotals.

A cube with a distinct count would shuffle each row sixteen times. To avoid this, row and respondent counts are
pre-aggregated at the finest grain, and only those counts are cubed.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from tallyfield.functions.answers import has_poor_health, is_uninsured
from tallyfield.operators.shaping import union_all
from tallyfield.schema import KEY

DIMENSIONS = ("_state", "survey_year", "sex", "educa")
_GROUPING_SETS = [
    list(subset)
    for size in range(len(DIMENSIONS) + 1)
    for subset in combinations(DIMENSIONS, size)
]


def _respondent_counts(df: DataFrame) -> DataFrame:
    """Return partial counts that sum to the exact distinct respondent count of each cube cell.

    Respondents with the same set of finest-grain cells contribute to the same subtotals, so they are counted together.
    Cells are deduplicated per respondent, so multiple rows in one cell count once.
    """
    cells = sort_array(collect_set(struct(*DIMENSIONS[1:]))).alias("cells")
    cell_set_counts = df.groupBy(*KEY).agg(cells).groupBy("_state", "cells").count()
    return (
        cell_set_counts.select(
            "_state", struct("_state", "cells").alias("kind"), "count", inline("cells")
        )
        .groupingSets(
            [["kind", *subset] for subset in _GROUPING_SETS], "kind", *DIMENSIONS
        )
        .agg(F.max("count").alias("respondents"))
        .drop("kind")
    )


def health_cube(interviews: DataFrame) -> DataFrame:
    """Compute the row count, distinct respondent count, and poor health and uninsured rates for each cube cell.

    A null dimension marks a subtotal over all its values. Missing sex and education answers are coded as 0.
    """
    filled_df = interviews.withColumns(
        {name: coalesce(col(name).cast("long"), lit(0)) for name in ("sex", "educa")}
    )
    count_exprs = {
        "row_count": count("*"),
        "poor": count_if(has_poor_health()),
        "rated": count(has_poor_health()),
        "uninsured": count_if(is_uninsured()),
        "asked": count(is_uninsured()),
    }
    base_counts = filled_df.groupBy(*DIMENSIONS).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    totals = base_counts.cube(*DIMENSIONS).agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )
    return (
        union_all([totals, _respondent_counts(filled_df)])
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("respondents").alias("respondents"),
            try_divide(F.sum("poor"), F.sum("rated")).alias("poor_health_share"),
            try_divide(F.sum("uninsured"), F.sum("asked")).alias("uninsured_share"),
        )
    )
