"""Which JSON types a source sends for each field, nested ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions import jsonvalue as J


def value_kinds(records: DataFrame, text: str = "body", keep: tuple[str, ...] = ("endpoint", "seq")) -> DataFrame:
    """One row per value inside each record that is a JSON object: the ``keep`` columns, ``path``, ``kind`` and ``flat``.

    A path joins the keys that lead to the value by dots and adds ``[]`` for each step into an
    array; kinds are ``string``, ``number``, ``boolean``, ``object`` and ``array``. Nulls have no
    kind and are left out. ``flat`` marks values of records with nothing nested, which hold each path once.

    Each step opens all objects and arrays of one depth, so there are as many steps as the
    deepest record has levels. Only nested objects and arrays are stored between the steps.
    """
    spark = records.sparkSession
    session.checkpoint_dir(spark)
    kind = J.kind(F.col("value"))
    named = F.when(kind.isin(*J.NUMERIC_KINDS), "number").otherwise(kind)
    # A bracket inside a string only costs the record a second look.
    flat = ~F.contains(F.col(text), F.lit("[")) & (F.substring_index(text, "{", 2) == F.col(text))

    def opened(level: DataFrame) -> DataFrame:
        outer = level.select(*keep, "flat", F.col("path").alias("above"), F.col("kind").alias("within"), F.col("value").alias("whole"))
        inner = outer.lateralJoin(spark.tvf.variant_explode(F.col("whole").outer()))
        step = F.when(F.col("within") == J.ARRAY, "[]").when(F.col("above") == "", F.col("key")).otherwise(F.concat(F.lit("."), "key"))
        return inner.select(*keep, "flat", F.concat("above", step).alias("path"), "value").withColumn("kind", named).where(F.col("kind") != J.NULL)

    def whole(some: DataFrame) -> DataFrame:
        return some.select(*keep, flat.alias("flat"), F.lit("").alias("path"), J.parse(F.col(text)).alias("value")).withColumn("kind", kind).where(F.col("kind") == J.OBJECT)

    found, level = opened(whole(records)), whole(records.where(~flat))
    while True:
        level = opened(level).where(F.col("kind").isin(J.OBJECT, J.ARRAY)).checkpoint()
        if level.isEmpty():
            return found.select(*keep, "path", "kind", "flat")
        found = found.union(opened(level))


def type_drift(kinds: DataFrame) -> DataFrame:
    """Per endpoint, the paths that come in two kinds or more: how many records hold each kind, and the first and last ``seq``.

    Values of flat records are simply counted; only those of nested ones are told apart by record.
    """
    nested = F.count_distinct(F.when(~F.col("flat"), F.col("seq")))
    counted = kinds.groupBy("endpoint", "path", "kind").agg(
        (F.count_if("flat") + nested).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    of_path = F.count(F.lit(1)).over(Window.partitionBy("endpoint", "path"))
    return counted.withColumn("_kinds", of_path).where("_kinds > 1").drop("_kinds")
