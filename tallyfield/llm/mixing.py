"""Mix sources to target weights by upsampling and downsampling their documents.

    sizes = compute_source_sizes(documents)
    weighted = assign_weights_by_name(sizes, {"books": 3, "web": 1})
    targets = allocate_token_budget(weighted, budget_share=1.5, max_repeats=2)
    mixed = mix_sources(documents, targets)

The sources table is never collected to the driver, so sources can be as fine-grained as web domains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import text_or_empty, flatten_struct, word_count
from tallyfield.operators.lookups import unique_column_name
from tallyfield.operators.numbering import add_row_index
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.shared import checkpoint

_RANDOM_BITS = 53


def _token_count(text: str, tokens: str | None) -> Column:
    return (
        coalesce(quoted(tokens).cast("long"), lit(0))
        if tokens
        else word_count(text_or_empty(text))
    )


def compute_source_sizes(
    documents: DataFrame,
    *,
    source: str = "source",
    text: str = "text",
    tokens: str | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``source_size``: the word count, or the sum of the ``tokens`` column if given.

    Documents with a null source are grouped as a separate source.
    """
    sizes = documents.select(
        quoted(source).alias("source"), _token_count(text, tokens).alias("size")
    )
    return checkpoint(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))


def assign_weights_by_name(
    sizes: DataFrame, weights: Mapping[str, float], default: float = 0.0
) -> DataFrame:
    """Add each source's ``weight`` from a mapping, using ``default`` for unlisted sources."""
    lookup = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return sizes.withColumn(
        "weight",
        coalesce(lookup.cast("map<string,double>")[col("source")], lit(default)),
    )


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    indexed, _ = add_row_index(sizes, [col("source").asc_nulls_last()], "turn")
    weight_array = lit([float(weight) for weight in weights])
    return indexed.withColumn("weight", weight_array[col("turn") % len(weights)]).drop(
        "turn"
    )


def allocate_token_budget(
    weighted: DataFrame, budget_share: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Allocate ``budget_share`` times the total tokens by ``weight``, adding a ``target`` and sampling ``rate``.

    Each target is capped at ``max_repeats`` times the source size. The excess is redistributed to the other sources by
    weight until none exceeds its cap; if all are capped, the remaining budget is unused. A source with no tokens or no
    positive weight gets a target and rate of 0.
    """
    if budget_share < 0 or max_repeats < 0:
        raise ValueError("budget_share and max_repeats must not be negative.")
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_repeats)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > cap
        total, allocated, uncapped_weight = weighted.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (updated := (budget_share * total - allocated) / uncapped_weight)
            <= tokens_per_weight
        ):
            break
        tokens_per_weight = updated
    target = least(weight * tokens_per_weight, cap)
    return weighted.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )


def mix_sources(
    documents: DataFrame,
    targets: DataFrame,
    *,
    seed: int = 0,
    keep_unused: bool = False,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Adds the source's ``source_size``, ``target`` and ``rate``, and a 1-based ``copy`` index. With ``keep_unused``, an
    unsampled document is retained as one row with a null ``copy``. Sources missing from ``targets`` are not sampled.

    Sampling uses a hash of the seed, id and text, so it is deterministic across reruns and task retries, and duplicate
    rows are each emitted equally often. Null ids and null, empty or very long texts are sampled normally. Other columns
    pass through unless their names collide with an output column, and empty input produces empty output. The documents
    are not shuffled as long as the sources table, which is counted first, is small enough to broadcast.
    """
    plan_col = unique_column_name("plan", documents)
    key_col = unique_column_name("planned_source", documents)
    rates = targets.select(
        col("source").alias(key_col),
        struct("source_size", "target", "rate").alias(plan_col),
    )
    joined = documents.join(
        broadcast_if_small(rates), quoted(source).eqNullSafe(col(key_col)), "left"
    )
    uniform = (
        shiftrightunsigned(
            xxhash64(lit(seed), quoted(doc_id), text_or_empty(text)), 64 - _RANDOM_BITS
        )
        / 2**_RANDOM_BITS
    )
    rate = col(plan_col)["rate"]
    n_copies = floor(rate) + (uniform < rate - floor(rate)).cast("long")
    explode_fn = explode_outer if keep_unused else explode
    copy_col = unique_column_name("emitted", documents)
    sampled = joined.drop(key_col).withColumn(
        copy_col, explode_fn(when(n_copies > 0, sequence(lit(1), n_copies)))
    )
    return (
        flatten_struct(sampled, plan_col)
        .drop("copy")
        .withColumnRenamed(copy_col, "copy")
    )
