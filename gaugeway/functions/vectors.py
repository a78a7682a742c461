"""Vector arithmetic on array columns."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unrolling more terms than this makes the generated method too large for the JVM to compile.
_MAX_UNROLLED_LENGTH = 24


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Return the double-precision dot product of two arrays, or null if either is null.

    For a small ``length``, the sum is unrolled, which runs about three times as fast.
    Pass ``length`` for at most one dot product per row.
    """
    if length and length <= _MAX_UNROLLED_LENGTH:
        return F.expr(
            " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
        )
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sum_arrays(column: str) -> Column:
    """Sum equal-length arrays element-wise across rows, with partial aggregation before shuffling."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))
