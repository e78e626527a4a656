"""Expressions that control how Spark evaluates a column without changing its value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns for a `select` so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a projected expression into every filter that it pushes down. It cannot do so
    through a generator, and this one always yields exactly one row.
    """
    return F.inline(F.array(F.struct(*columns)))


def without_whole_stage_codegen(column: Column) -> Column:
    """Wrap `column` to exclude the enclosing wide projection from whole-stage code generation.

    Whole-stage codegen puts the projection in a single Java method. The JVM does not JIT-compile methods over
    8,000 bytes, so it would run five to ten times slower than the small methods that Spark generates otherwise.
    """
    return F.transform(F.array(column), lambda value: value)[0]
