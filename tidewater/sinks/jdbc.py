"""Upserts into a keyed table of an external database over JDBC.

Spark's JDBC writer only appends, and an append fails on a duplicate primary
key.  An upsert is therefore two steps: executors write the (already
one-row-per-key) changes in parallel to a staging table, then one statement
on the database merges staging into the target.  Replaying the same changes
leaves the target unchanged.  The database driver jar must be on the
classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    dialect: str = "ansi") -> str:
    """The statement that merges ``staging`` into ``target`` by ``keys``.

    ``ansi`` is SQL:2003 ``MERGE`` (Derby, PostgreSQL 15+, SQL Server,
    Oracle); ``mysql`` uses ``INSERT ... ON DUPLICATE KEY UPDATE``.
    """
    values = [c for c in columns if c not in keys]
    cols = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in values)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    if dialect != "ansi":
        raise ValueError(f"unknown dialect {dialect!r}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    ins = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({ins})")


def upsert_jdbc(changes: DataFrame, url: str, target: str, keys: Sequence[str],
                properties: dict[str, str], dialect: str = "ansi",
                staging: str | None = None, column_types: str | None = None) -> None:
    """Upsert ``changes`` (one row per key) into ``target`` over JDBC.

    Credentials come from ``properties``; nothing is stored in code.
    ``column_types`` is passed as ``createTableColumnTypes`` for the staging
    table (for example ``"id VARCHAR(512)"`` where strings are keys).
    """
    staging = staging or f"{target}_staging"
    writer = changes.write.mode("overwrite").option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=properties)
    statement = merge_statement(target, staging, keys, changes.columns, dialect)
    jvm = changes.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
        conn.commit()
    finally:
        conn.close()
