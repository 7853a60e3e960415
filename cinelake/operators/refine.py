"""Row-selection operators used to refine validated records into star tables.

All of them are declarative: the optimizer pushes filters below them and
plans the shuffles.  "First" and "latest" always name an explicit order, so
results never depend on how the input happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names: list[str] | tuple[str, ...]) -> list[Column]:
    return [F.col(n) for n in names]


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep, for each ``key``, the whole row that comes first in ``order``.

    Planned as a rank-one window: Spark inserts a partial group limit before
    the shuffle, so each map task sends at most one row per key even when a
    key is very hot.  ``order`` must be total within a key for a stable result.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: list[str], newest_first: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first by ``newest_first`` (for example time, then value, descending)."""
    return first_per_key(df, key, newest_first)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Force a fixed column list and order: extras are dropped, missing columns become typed nulls."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns`` (all by default)."""
    return df.dropna(how="any", subset=columns)


def keep_known(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose ``child_col`` occurs in ``parent.parent_col`` (a semi join).

    Adaptive execution picks a broadcast when the parent turns out small at
    run time and otherwise a shuffle join whose hot keys it splits.
    """
    keys = parent.select(F.col(parent_col).alias("_parent_key"))
    return child.join(keys, F.col(child_col) == F.col("_parent_key"), "left_semi")


def drop_known(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``child_col`` occurs nowhere in ``parent.parent_col`` (an anti join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key"))
    return child.filter(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti")


def explode_pairs(df: DataFrame, owner: str, array_col: str, element_field: str, names: tuple[str, str]) -> DataFrame:
    """Distinct (owner, element field) pairs from an array of structs; null and empty arrays give nothing."""
    return (
        df.select(F.col(owner).alias(names[0]), F.explode(array_col).alias("_e"))
        .select(names[0], F.col("_e")[element_field].alias(names[1]))
        .filter(F.col(names[1]).isNotNull())
        .distinct()
    )
