"""Evaluate an expensive column once, even when later steps filter on it.

Catalyst pushes a filter below the projection that computes the filtered
column, copying the column's expression into the filter. For a JSON parse
that means parsing every value twice or more. A generator is a barrier to
that rewrite: a filter on a generator's output stays above it. Producing the
column with ``explode`` over a one-element array yields exactly one row per
input row (also when the value is null) and computes the expression once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bound(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` with column ``name`` = ``expr``, computed once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
