"""Raking (iterative proportional fitting) of each state's respondents to the nationwide margins.

Respondents with the same answers share a weight, so fitting runs on each state's contingency table (96 cells for
sex, education and income). Individual rows are read only to compute the counts and to join the weights back.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfield.functions.answers import is_valid
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.schema import KEY

MARGINS = ("sex", "educa", "income2")


def rake(
    demographic: DataFrame, margins: Sequence[str] = MARGINS, num_iterations: int = 25
) -> DataFrame:
    """Compute a ``raked_weight`` for each distinct respondent and combination of valid answers to ``margins``.

    Each state's weights sum to its row count. Categories absent from a state are excluded from its targets.
    """

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(list(margins))
        cell_counts = cells["count"].to_numpy(float)
        weights = np.ones(len(cells))
        margin_targets = []
        for margin in margins:
            _, first_idx, category_idx = np.unique(
                cells[margin], return_index=True, return_inverse=True
            )
            nationwide_counts = cells[f"nationwide_{margin}"].to_numpy(float)[first_idx]
            margin_targets.append(
                (
                    category_idx,
                    nationwide_counts / nationwide_counts.sum() * cell_counts.sum(),
                )
            )
        for category_idx, targets in margin_targets * num_iterations:
            weights *= (targets / np.bincount(category_idx, cell_counts * weights))[
                category_idx
            ]
        return cells[["_state", *margins]].assign(raked_weight=weights)

    keys = ["_state", *margins]
    valid_df = (
        demographic.where(reduce(and_, map(is_valid, margins)))
        .select(*KEY, *margins)
        .distinct()
    )
    margin_totals = {
        f"nationwide_{margin}": F.sum("count").over(Window.partitionBy(margin))
        for margin in margins
    }
    counts = valid_df.groupBy(*keys).count().withColumns(margin_totals)
    weights = counts.groupBy("_state").applyInPandas(
        fit, valid_df.select(*keys).schema.add("raked_weight", "double")
    )
    return valid_df.join(broadcast_if_small(weights), keys).select(
        "_state", "seqno", *margins, "raked_weight"
    )
