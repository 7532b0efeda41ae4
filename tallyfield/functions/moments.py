"""Statistics computed from counts and sums, which are order-independent and support map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, sqrt, try_divide, when

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def share(flag: Column) -> Column:
    """Aggregate a boolean column into the proportion of non-null values that are true."""
    return avg(flag.cast("int"))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match the condition; 0 if none match."""
    return F.sum(
        when(condition, col(amount) if isinstance(amount, str) else amount).otherwise(0)
    )


def comoment(count: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Compute the population covariance multiplied by the squared row count.

    Sums of integer codes are exact in a double, so a constant answer yields exactly 0.
    """
    return count.cast("double") * sum_xy - sum_x.cast("double") * sum_y


def sample_stddev(count: Column, sum_x: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation (divisor n - 1); null for a single row."""
    scaled_variance = greatest(comoment(count, sum_x, sum_x, sum_of_squares), lit(0.0))
    return sqrt(try_divide(scaled_variance, count.cast("double") * (count - 1)))
