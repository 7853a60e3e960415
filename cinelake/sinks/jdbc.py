"""Loading star tables into an external SQL warehouse over JDBC.

Each table is written in parallel by the executors to a staging table with
Spark's JDBC writer, then merged into the target by one set-based statement
in its own transaction, parents first.  The merge inserts new keys and
overwrites every non-key column of existing ones; when every column is part
of the key, existing rows are kept.  A failure names the table and its row
count and leaves the target of that table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.constraints import TableSpec


def merge_statement(dialect: str, target: str, staging: str, spec: TableSpec) -> str:
    """The merge of ``staging`` into ``target`` for ``postgresql`` (ON CONFLICT) or ``ansi`` (MERGE)."""
    cols = spec.columns
    key = list(spec.key)
    rest = [c for c in cols if c not in key]
    col_list = ", ".join(cols)
    if dialect == "postgresql":
        action = "DO NOTHING" if not rest else "DO UPDATE SET " + ", ".join(f"{c} = EXCLUDED.{c}" for c in rest)
        return (
            f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging} "
            f"ON CONFLICT ({', '.join(key)}) {action}"
        )
    if dialect == "ansi":
        on = " AND ".join(f"t.{k} = s.{k}" for k in key)
        update = "" if not rest else " WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{c} = s.{c}" for c in rest)
        values = ", ".join(f"s.{c}" for c in cols)
        return (
            f"MERGE INTO {target} t USING {staging} s ON {on}{update} "
            f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({values})"
        )
    raise ValueError(f"unknown dialect {dialect!r}")


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements in one transaction through the JDBC driver on the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def load_tables(spark: SparkSession, url: str, tables: list[tuple[TableSpec, str, DataFrame]],
                properties: dict | None = None, dialect: str = "postgresql", create_ddl: dict | None = None) -> list[dict]:
    """Load (spec, target table, frame) triples in the given order (parents first).

    ``create_ddl`` maps a target to its ``CREATE TABLE IF NOT EXISTS``
    statement, run before the first load.  Returns rows loaded per table.
    """
    properties = dict(properties or {})
    out = []
    for spec, target, df in tables:
        if create_ddl and target in create_ddl:
            _execute(spark, url, properties, [create_ddl[target]])
        staging = f"{target}_staging"
        rows = df.count()
        df.select(*spec.columns).write.mode("overwrite").jdbc(url, staging, properties=properties)
        try:
            _execute(spark, url, properties, [merge_statement(dialect, target, staging, spec), f"DROP TABLE {staging}"])
        except Exception as exc:
            raise RuntimeError(f"loading {target} ({rows} rows) failed: {exc}") from exc
        out.append({"table_name": target, "rows": rows})
    return out
