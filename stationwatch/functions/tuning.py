"""Performance-tuning expressions that do not affect query results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression for one column of a select so downstream filters don't recompute it.

    Predicate pushdown inlines a column's expression into every filter on it, but stops at a generator.
    """
    return F.explode(F.array(expr))


def binary_sort_key(*exprs: str) -> Column:
    """Encode bigints as an order-preserving binary key, which aggregates compare much faster than a struct."""
    hex_parts = [
        F.lpad(F.hex(F.expr(expr).bitwiseXOR(_SIGN_BIT)), 16, "0") for expr in exprs
    ]
    return F.unhex(F.concat(*hex_parts))
