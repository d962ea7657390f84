"""Performance hints for building and evaluating large expressions. Results are unaffected."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, least, struct

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext.

    Each expression node takes several JVM calls to build, which a job would otherwise repeat
    for every load or batch.
    """
    cached = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached(SparkContext.getOrCreate(), *args)

    return wrapper


def isolate_codegen(value: Column) -> Column:
    """Make Spark compile `value` into a separate JVM method.

    Whole-stage codegen inlines a projection into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes, which makes cleaning three times slower. Referencing an expression
    twice lets subexpression elimination extract it into its own method, still evaluated once.
    """
    return least(value, value)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed into the column expressions of `df`.

    A pushed-down filter repeats those expressions, such as a date parser, once per reference.
    Select the required columns first, because this step also blocks column pruning.
    """
    return df.select(inline(array(struct(*df.columns))))
