"""Removal of lines that repeat an earlier line, or nearly do.

Two lines are near repeats when one word inserted, deleted or replaced makes
them equal. Then leaving out one word of either, or of the longer one, gives
the same words. So each line's variants with one word left out are join keys,
together with the line itself. One edit leaves a half of the line as it is, so
only lines that share a half with another line need their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text

#: In shorter lines one word says too much for an edit to be a repeat; only their copies go.
LEAST_WORDS = 8
FACTOR = 0xD1342543DE82EF95


class LineHasher:
    """Hashes of word sequences from which those of their parts follow."""

    def __init__(self):
        self.hasher = text.WordHasher()
        self._grow(4096)

    def _grow(self, n: int) -> None:
        one = np.ones(1, np.uint64)
        self.power = np.cumprod(np.concatenate([one, np.full(n, FACTOR, np.uint64)]))
        self.back = np.cumprod(np.concatenate([one, np.full(n, pow(FACTOR, -1, 2**64), np.uint64)]))

    def totals(self, line: bytes) -> np.ndarray:
        """Running hashes: element k stands for the line's first k words."""
        words, _ = self.hasher(line)
        if len(words) >= len(self.power):
            self._grow(2 * len(words))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.power[: len(words)])])

    def halves(self, totals: np.ndarray) -> np.ndarray:
        """Keys of the first and second half, as seen with a line of as many words or more, and with a shorter one."""
        n = len(totals) - 1
        words = np.array([n, n - 1])
        first, last = words // 2, n - (words - words // 2)
        number = (2 * words).astype(np.uint64)
        return text.mix(np.concatenate([
            totals[first] + number, (totals[n] - totals[last]) * self.back[last] + number + np.uint64(1)]))

    def variants(self, totals: np.ndarray) -> np.ndarray:
        """The line with each of its words left out, then the line itself."""
        return np.append(totals[:-1] + (totals[-1] - totals[1:]) * self.back[1], totals[-1])


def one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one word inserted, deleted or replaced, or none, makes the word lists equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, version, line (from 0) of lines that nearly repeat an earlier line of ``docs`` (doc_id, version, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = LineHasher()
        for batch in batches:
            rows = []
            for doc, version, value in zip(*(c.to_pylist() for c in batch.columns)):
                for k, line in enumerate((value or "").encode("utf-8", "surrogatepass").split(b"\n")):
                    if line.strip():
                        totals = hasher.totals(line)
                        halves = hasher.halves(totals).view(np.int64) if len(totals) > least_words else []
                        rows.append((doc, version, k, text.mix(totals[-1:]).view(np.int64)[0], halves))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in
                 enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                names=["doc_id", "version", "line", "whole", "halves"])

    place = ["doc_id", "version", "line"]
    lines = text.saved(docs.select("doc_id", "version", "text").mapInArrow(
        hashed, "doc_id bigint, version bigint, line bigint, whole bigint, halves array<bigint>")
        .select(F.struct(*place).alias("at"), "whole", "halves"), "lines")
    copied = lines.groupBy("whole").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last")
    lines = lines.join(copied.drop("last"), "whole", "left")
    copies = lines.where("at <> first").select("at.*")

    halves = lines.where("first is null or at = first").select("at", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("at").alias("x"), F.max("at").alias("y")).where("x <> y").select("half")
    wanted = (halves.join(shared, "half").select("at.*").distinct()
              .groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines")))
    near = text.saved(
        docs.join(wanted, ["doc_id", "version"])
        .select("doc_id", "version", "lines", F.posexplode(F.split("text", "\n")).alias("line", "words"))
        .withColumn("line", F.col("line").cast("bigint")).where(F.array_contains("lines", F.col("line")))
        .select(F.struct(*place).alias("at"), "words").distinct(), "lines")

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = LineHasher()
        for batch in batches:
            keys = [hasher.variants(hasher.totals(line.encode("utf-8", "surrogatepass"))) for line in batch.column("words").to_pylist()]
            size = np.array([len(k) for k in keys], np.int64)
            word = np.concatenate([np.zeros(0, np.int64), *(np.append(np.arange(n - 1), -1) for n in size)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("at").take(pa.array(np.repeat(np.arange(len(size)), size))), pa.array(word, pa.int64()),
                 pa.array(text.mix(np.concatenate([np.zeros(0, np.uint64), *keys])).view(np.int64))],
                names=["at", "word", "variant"])

    variants = near.mapInArrow(left_out, "at struct<doc_id:bigint,version:bigint,line:bigint>, word bigint, variant bigint")
    variants = text.saved(variants, "lines")
    # Lines replaced in one word lose the same word; one that lacks a word is itself the other's variant.
    firsts = variants.groupBy("variant", "word").agg(F.min("at").alias("earlier"))
    whole, less = firsts.where("word = -1").drop("word"), firsts.where("word >= 0").groupBy("variant").agg(F.min("earlier").alias("earlier"))
    pairs = (variants.where("word >= 0").join(firsts, ["variant", "word"]).select("at", "earlier")
             .union(variants.where("word >= 0").join(whole, "variant").select("at", "earlier"))
             .union(variants.where("word = -1").join(less, "variant").select("at", "earlier"))
             .where("earlier < at").distinct())

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*([line.encode("utf-8", "surrogatepass").lower().split() for line in batch.column(k).to_pylist()] for k in (1, 2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array([one_edit(a, b) for a, b in both], pa.bool_()))], names=["at"])

    near_copies = (pairs.join(near, "at")
                   .join(near.select(F.col("at").alias("earlier"), F.col("words").alias("others")), "earlier")
                   .select("at", "words", "others")
                   .mapInArrow(confirmed, "at struct<doc_id:bigint,version:bigint,line:bigint>"))
    return copies.union(near_copies.select("at.*")).distinct()


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, long ones also but for one word.

    ``docs`` has doc_id and text; all other columns stay as they are. Lines are in order of
    doc_id and place; each is compared with the lines as given, removed ones too. Words are
    compared without regard to the case of A-Z. Lines under ``least_words`` words go only when
    all words are equal, and lines without words stay. A null text stays null, and a text all
    of whose lines go is empty. Rows with equal doc_id and text count as one document and stay
    alike; a null doc_id comes first.
    """
    least = -(2**63)
    key = [F.coalesce("doc_id", F.lit(least)).alias("doc_id"), F.xxhash64("text").alias("version")]
    gone = (repeated_lines(docs.select(*key, "text"), least_words)
            .groupBy(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"))
            .agg(F.collect_list("line").alias("__gone")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("__gone", k.cast("bigint"))), "\n")
    return (docs.join(gone, (F.coalesce(docs["doc_id"], F.lit(least)) == F.col("__doc"))
                      & (F.xxhash64(docs["text"]) == F.col("__version")), "left")
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept))
            .drop("__doc", "__version", "__gone"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every document without near-repeated lines."""
    return remove_repeated_lines(text.documents(spark, data_dir).select("doc_id", "text"))
