"""Record linkage of repeat interviews through their primary sampling unit (PSU) numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from tallyfield.operators.components import connected_components
from tallyfield.operators.lookups import salted_lookup_join
from tallyfield.operators.shaping import round_to_integers
from tallyfield.schema import KEY
from tallyfield.shared import checkpoint


def link_cases(interviews: DataFrame) -> DataFrame:
    """Assign each respondent to a case: a connected component of the ``seqno``-``_psu`` graph within their state.

    ``case_id`` is the smallest ``seqno`` in the case, and ``case_size`` is its number of distinct ``seqno`` values.
    """
    ids = round_to_integers(interviews.select("_state", "seqno", "_psu"))
    edges = ids.filter(col("seqno") != col("_psu")).select(
        "_state", "seqno", array("_psu")
    )
    components = connected_components(
        edges.toDF("_state", "node", "neighbours"), ["_state"]
    )
    labelled_df = (
        ids.select(*KEY)
        .distinct()
        .join(components.withColumnRenamed("node", "seqno"), list(KEY), "left")
    )
    members = checkpoint(
        labelled_df.withColumn("component", coalesce("component", "seqno"))
    )
    cases = members.groupBy("_state", "component").agg(
        F.min("seqno").alias("case_id"), count("*").alias("case_size")
    )
    lookup = checkpoint(cases.filter(col("case_size") > 1))
    joined = salted_lookup_join(
        members,
        lookup,
        ["_state", "component"],
        "case_size",
        members.count(),
        col("seqno"),
    )
    singleton_defaults = {
        "case_id": coalesce("case_id", "seqno"),
        "case_size": coalesce("case_size", lit(1)),
    }
    return joined.withColumns(singleton_defaults).select(
        "_state", "seqno", "case_id", "case_size"
    )
