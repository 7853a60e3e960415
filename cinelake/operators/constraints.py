"""Key and constraint checks over tables described by a :class:`TableSpec`.

Plain Parquet tables cannot enforce keys, so the warehouse checks every merged
table before it is published.  Each check is one aggregation or anti join
and returns counts only; :func:`violating_rows` lists the rows behind them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key, unique keys, foreign keys and column rules of one table.

    ``max_length`` maps a text column to its limit in code points; ``ranges``
    maps a numeric column to its inclusive bounds.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign: tuple[ForeignKey, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict = field(default_factory=dict, compare=False, hash=False)
    ranges: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _any_null(cols: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def key_summary(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: distinct non-null keys held by more than one row, and rows with a null key column.

    Counting per key is a hash aggregation with map-side combining, so a hot
    key costs one partial count per task.
    """
    nulls = df.agg(F.count_if(_any_null(key)).alias("null_key_rows"))
    dup = (
        df.filter(~_any_null(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    )
    return dup.crossJoin(nulls)


def primary_key_check(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per table: its key columns, duplicated keys and rows with a null key column."""
    parts = []
    for spec in specs:
        s = key_summary(tables[spec.name], spec.key)
        parts.append(
            s.select(
                F.lit(spec.name).alias("table_name"),
                F.lit(",".join(spec.key)).alias("key_columns"),
                F.col("duplicate_keys").cast("bigint"),
                F.col("null_key_rows").cast("bigint"),
            )
        )
    return _union(parts)


def unique_check(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per unique constraint: value combinations held by more than one row, and the rows in them.

    Rows with a null in a constrained column never conflict.
    """
    parts = []
    for spec in specs:
        for cols in spec.unique:
            groups = (
                tables[spec.name]
                .filter(~_any_null(cols))
                .groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1")
            )
            parts.append(
                groups.agg(
                    F.count(F.lit(1)).alias("duplicate_groups"), F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_involved")
                ).select(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(",".join(cols)).alias("columns"),
                    F.col("duplicate_groups").cast("bigint"),
                    F.col("rows_involved").cast("bigint"),
                )
            )
    return _union(parts)


def column_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Column, rule name and the condition that breaks it; a null breaks only ``not_null``, NaN breaks ``range``."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in spec.not_null]
    rules += [(c, "max_length", F.char_length(F.col(c)) > F.lit(limit)) for c, limit in spec.max_length.items()]
    rules += [(c, "range", (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))) for c, (lo, hi) in spec.ranges.items()]
    return rules


def column_constraint_check(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per table, column and rule: rows that break it.  A null passes every rule but ``not_null``.

    All rules of one table are counted in a single aggregation.
    """
    parts = []
    for spec in specs:
        rules = column_rules(spec)
        if not rules:
            continue
        counts = tables[spec.name].agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        stacked = F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                    for i, (c, rule, _) in enumerate(rules)
                ]
            )
        )
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), stacked))
    return _union(parts)


def foreign_key_check(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per foreign key: child rows whose non-null value matches no parent key."""
    parts = []
    for spec in specs:
        for fk in spec.foreign:
            orphans = orphan_rows(tables[spec.name], tables[fk.parent], fk)
            parts.append(
                orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
                    F.lit(spec.name).alias("child_table"),
                    F.lit(fk.column).alias("child_column"),
                    F.lit(fk.parent).alias("parent_table"),
                    "orphan_rows",
                )
            )
    return _union(parts)


def orphan_rows(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key (an anti join)."""
    keys = parent.select(F.col(fk.parent_column).alias("_parent_key"))
    return child.filter(F.col(fk.column).isNotNull()).join(keys, F.col(fk.column) == F.col("_parent_key"), "left_anti")


def violating_rows(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Every row that breaks a rule of its table: ``(table_name, rule, columns, row_key, rows)``.

    ``rule`` is ``not_null``, ``max_length``, ``range``, ``foreign_key``, ``unique`` or
    ``primary_key`` and ``columns`` the constrained columns, joined by commas. ``row_key`` is
    the primary key of the breaking rows as text, a null written ``null``; ``rows`` is how many
    have it. A row counts under each rule that it breaks. The totals equal those of the checks.

    Repeated values are counted per key before they are compared, so a value that many rows
    share is never gathered in one task.
    """
    parts = []
    for spec in specs:
        key = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in spec.key])
        rows = tables[spec.name].withColumn("_row_key", key)

        def found(broken: DataFrame, rule: str, columns: tuple[str, ...], n: Column = F.lit(1), name: str = spec.name) -> DataFrame:
            return broken.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(",".join(columns)).alias("columns"), F.col("_row_key").alias("row_key"), n.alias("rows"))

        rules = column_rules(spec)
        if rules:
            broken = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("columns"))) for c, rule, cond in rules]))
            parts.append(rows.select(F.lit(spec.name).alias("table_name"), F.col("_row_key").alias("row_key"), F.lit(1).alias("rows"), F.inline(broken)).select("table_name", "rule", "columns", "row_key", "rows"))
        for fk in spec.foreign:
            parts.append(found(orphan_rows(rows, tables[fk.parent], fk), "foreign_key", (fk.column,)))
        for rule, columns in [("primary_key", spec.key), *(("unique", u) for u in spec.unique)]:
            per_key = rows.filter(~_any_null(columns)).groupBy(*columns, "_row_key").agg(F.count(F.lit(1)).alias("_n"))
            repeated = per_key.groupBy(*columns).agg(F.sum("_n").alias("_all")).filter("_all > 1")
            parts.append(found(per_key.join(repeated, list(columns), "left_semi"), rule, columns, F.col("_n")))
    return _union(parts).groupBy("table_name", "rule", "columns", "row_key").agg(F.sum("rows").alias("rows"))


def violation_count(report: DataFrame, columns: list[str]) -> int:
    """Total of the given count columns over a check report (a handful of rows)."""
    total = report.agg(F.sum(sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0))).alias("t")).first()["t"]
    return int(total or 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
