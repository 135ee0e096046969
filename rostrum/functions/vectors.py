"""Column expressions for scores and for dense vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    expr,
    forall,
    lit,
    log,
    rint,
    sqrt,
    zip_with,
)

from rostrum.functions.columns import ColumnOrName, as_column

# Scores are compared to nine decimal places.
SCORE_SCALE = 1e9


def round_score(score: ColumnOrName) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties.

    Mathematically equal scores such as ``2 ln 2`` and ``ln 4`` can differ by floating-point error,
    which must not affect ranking.
    """
    return rint(as_column(score) * SCORE_SCALE)


def idf(n_docs: ColumnOrName, doc_freq: ColumnOrName) -> Column:
    """Compute the smoothed inverse document frequency, which is 0 for a term present in every document."""
    return log((as_column(n_docs) + 1) / (as_column(doc_freq) + 1))


def is_finite_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that the array has exactly ``size`` elements and none is null, infinite or NaN."""
    return (F.size(vector) == size) & forall(vector, lambda x: F.abs(x) < float("inf"))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return zip_with(left, right, lambda x, y: x - y)


def vector_sum(vector: str, size: int, weight: str | None = None) -> Column:
    """Sum a group's vectors element-wise, optionally weighted, with partial aggregation before the shuffle."""
    factor = f" * `{weight}`" if weight else ""
    return _elementwise_expr(f"sum(`{vector}`[{{}}]{factor})", size)


def vector_mean(vector: str, size: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return _elementwise_expr(f"sum(`{vector}`[{{}}]) / count(*)", size)


def weighted_vector_mean(vector: str, weight: str, size: int) -> Column:
    """Aggregate a group's vectors into their frequency-weighted mean, or a zero vector if all weights are 0."""
    return _elementwise_expr(
        f"sum(`{vector}`[{{}}] * double(`{weight}`)) / greatest(sum(`{weight}`), 1)",
        size,
    )


def dominant_topic(mixture: ColumnOrName) -> Column:
    """Return the zero-based argmax of the topic mixture, taking the first index on ties."""
    return (array_position(mixture, array_max(mixture)) - 1).cast("int")


def _elementwise_expr(template: str, size: int) -> Column:
    """Build the array as a single SQL expression; building it column by column takes hundreds of JVM calls."""
    return expr(f"array({', '.join(template.format(i) for i in range(size))})")
