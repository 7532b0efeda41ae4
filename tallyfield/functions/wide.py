"""Performance workaround for wide projections over dozens of answer columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def without_whole_stage_codegen(value: Column) -> Column:
    """Wrap a value in a no-op that disables whole-stage codegen for the enclosing projection or filter.

    Whole-stage codegen compiles a projection into a single JVM method. Methods over 8,000 bytes are not JIT-compiled
    and run at about a third of the speed. An operator containing a higher-order function is instead compiled
    separately, as many small methods. Unlike setting ``spark.sql.codegen.hugeMethodLimit``, this works in any session.
    """
    return when(expr("exists(array(true), flag -> flag)"), value)
