"""Vector arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of the same length."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
