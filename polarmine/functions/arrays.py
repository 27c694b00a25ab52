"""Exploding computed arrays without evaluating them twice.

For a plain ``explode`` Spark infers a ``size(array) > 0`` filter and pushes
it below the projection that computes the array, so an expensive array
expression (tokenising, stemming) would run once in the filter and again
in the projection.  ``explode_outer`` infers nothing; the empty-array row it
emits is dropped right after the generator instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_elements(
    df: DataFrame, array: Column | str, alias: str, keep: Sequence[Column | str] = (), pos: str | None = None
) -> DataFrame:
    """One row per array element with the ``keep`` columns (and its 0-based ``pos``)."""
    if pos is None:
        generated = F.explode_outer(array).alias(alias)
    else:
        generated = F.posexplode_outer(array).alias(pos, alias)
    return df.select(*keep, generated).where(F.col(alias).isNotNull())
