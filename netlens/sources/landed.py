"""Landed raw inputs: log-line tables and folders of log files.

Raw feeds arrive either as Parquet tables of lines (``file_name``,
``line_no``, ``line``) or as folders of plain or gzip text files. Both become
the same DataFrame of lines, which every decode job accepts, batch or
streaming.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_name", "line_no", "line"]


def landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<data_dir>/<name>.parquet``."""
    return (spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """A folder of log files (recursively, plain or ``.gz``) as lines.

    Returns ``file_name`` (relative to ``path``), ``line_no`` (from 1) and
    ``line`` without its newline; invalid UTF-8 becomes U+FFFD.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block")))
    return number_lines(raw, path)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Lines as read from text files (``line``, ``_path``, ``_block``) with file name and line number.

    The file name is relative to ``root``. No file is read in one piece and no
    line is moved: each task counts the lines of its file splits as they pass,
    and only the later splits of large files look up how many lines came before.
    """
    root = os.path.abspath(root) if "://" not in root else root.rstrip("/")
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    later = splits.withColumn("_before", F.sum("_n").over(per_file)).where(F.col("_block") > 0).drop("_n")
    rows = raw.select("_path", "_block", F.make_valid_utf8("line").alias("line"))
    rows = rows.mapInArrow(_count_in_splits, "_path string, _block bigint, line string, _place bigint")
    rel = F.regexp_replace(decoded_path("_path"), r"^.*?" + _quote(root) + "/", "")
    return (rows.join(F.broadcast(later), ["_path", "_block"], "left")
            .select(rel.alias("file_name"), (F.coalesce("_before", F.lit(0)) + F.col("_place")).alias("line_no"), "line"))


def _count_in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each line's place in its file split, from 1; the lines of a split follow each other."""
    split, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        path, block = batch.column(0), batch.column(1)
        new = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1]))
        starts = np.concatenate([[0], np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1])
        places = np.arange(1, batch.num_rows + 1) - np.repeat(starts, np.diff([*starts, batch.num_rows]))
        if (path[0].as_py(), block[0].as_py()) == split:
            places[: starts[1] if len(starts) > 1 else None] += seen
        split, seen = (path[-1].as_py(), block[-1].as_py()), int(places[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())],
                                         names=["_path", "_block", "line", "_place"])


def decoded_path(col: str) -> Column:
    """A file's URI as a plain path; only ``%XX`` stands for other characters."""
    return F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B")))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
