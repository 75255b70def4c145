"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(builder: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions returned by ``builder``, keyed by arguments and Spark context.

    Every operator in an expression requires a JVM call. Without caching, each micro-batch would
    spend a noticeable amount of time rebuilding the same expressions.
    """

    @lru_cache(maxsize=16)
    def cached_build(sc: SparkContext, *args: object) -> Built:
        return builder(*args)

    @wraps(builder)
    def wrapper(*args: object) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
