"""Stored tables on plain Parquet: idempotent append, keyless append, reads, rebuilds.

A table lives at ``<root>/<name>``, partitioned by ``event_date`` where it
has one. Every record key determines its time, so all copies of a key fall
in the same date partition: de-duplicating a batch against the store only
reads the partitions of the batch's own dates (NULL dates included).
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.sources.schemas import PARTITION_COLUMN, TABLE_KEYS, is_partitioned, schema


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def table_exists(spark: SparkSession, root: str, table: str) -> bool:
    """Whether anything was written to the table, on whatever file system its path names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(path) and any(
        not f.getPath().getName().startswith(("_", ".")) for f in files.listStatus(path))


def read_table(spark: SparkSession, root: str, table: str, ddl: str | None = None) -> DataFrame:
    """A stored table under its current schema.

    Columns added after older files were written read as NULL in their rows;
    a table that was never written reads as empty.
    """
    st = schema(table) if ddl is None else _ddl_schema(ddl)
    if not table_exists(spark, root, table):
        return spark.createDataFrame([], st)
    return spark.read.schema(st).parquet(table_path(root, table))


def _ddl_schema(ddl: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl)


def _write(df: DataFrame, path: str, partitioned: bool, mode: str = "append") -> None:
    if partitioned:
        # Rebalancing brings a date's rows together and splits large dates by their measured size.
        (df.hint("rebalance", PARTITION_COLUMN).write.mode(mode)
         .partitionBy(PARTITION_COLUMN).parquet(path))
    else:
        df.write.mode(mode).parquet(path)


def batch_dates(batch: DataFrame) -> list:
    """The distinct partition dates of a batch: one small value per day."""
    return [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]


def append_new(spark: SparkSession, batch: DataFrame, root: str, table: str,
               keys: list[str] | None = None) -> None:
    """Append the rows whose key is not stored yet; a stored key is never updated.

    ``batch`` must already hold one row per key. Replaying a batch, or any
    part of it, adds nothing.
    """
    keys = keys or TABLE_KEYS[table]
    path = table_path(root, table)
    partitioned = is_partitioned(table)
    cols = [f.name for f in schema(table).fields]
    batch = batch.select(*cols)
    if not table_exists(spark, root, table):
        _write(batch, path, partitioned)
        return
    # The batch is read for its dates and again for the join; what made it runs once.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = read_table(spark, root, table)
        if partitioned:
            dates = batch_dates(batch)
            known = [d for d in dates if d is not None]
            pred = F.col(PARTITION_COLUMN).isin(known) if known else F.lit(False)
            if any(d is None for d in dates):
                pred = pred | F.col(PARTITION_COLUMN).isNull()
            stored = stored.where(pred)
        _write(batch.join(stored.select(*keys), keys, "left_anti"), path, partitioned)
    finally:
        batch.unpersist()


def append_rows(batch: DataFrame, root: str, table: str) -> None:
    """Keyless append: every row is stored, a replayed batch is stored twice."""
    cols = [f.name for f in schema(table).fields]
    _write(batch.select(*cols), table_path(root, table), is_partitioned(table))


def rebuild_partitions(spark: SparkSession, rebuilt: DataFrame, root: str, table: str,
                       first_day: date, last_day: date) -> None:
    """Replace the date partitions ``first_day..last_day`` of one table and nothing else.

    Dynamic partition overwrite rewrites exactly the dates the rebuilt rows
    hold; partitions outside the range and other tables are not touched.
    Must not run while a stream appends to the same table.
    """
    cols = [f.name for f in schema(table).fields]
    part = rebuilt.select(*cols).where(F.col(PARTITION_COLUMN).between(F.lit(first_day), F.lit(last_day)))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _write(part, table_path(root, table), True, mode="overwrite")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def table_rows(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Row count of each stored table, one row per table."""
    out = None
    for t in tables:
        counted = read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out
