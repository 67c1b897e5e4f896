"""Packing documents into training sequences of fixed length.

Only the histogram of lengths decides how lengths go together, and it has as
many bins as a sequence has tokens, whatever the corpus. Patterns of a few
lengths that fill a sequence exactly are enumerated; non-negative least squares
fits how often to repeat each so that together they use up the histogram. The
repeats are rounded down, and the lengths left over are packed by best fit.
Each piece then finds its place from its length and its rank among the pieces
of that length, which needs no sorting and no large group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm import text

SEQUENCE_TOKENS = 1024
TRIPLES = 6000
#: Lengths drawn for patterns of four and more.
DRAWN = 60_000
STEPS = 400
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Repeats x >= 0 of the patterns that minimise the squared error to ``counts``.

    ``patterns`` has one row of lengths for each pattern, 0 where there is none.
    Multiplicative updates keep every value non-negative.
    """
    bins, used = len(counts), patterns > 0
    gather = lambda y: np.where(used, y[patterns], 0).sum(axis=1)
    wanted, x = gather(counts.astype(float)), np.full(len(patterns), counts.sum() / max(1, used.sum()))
    for _ in range(steps):
        made = np.bincount(patterns[used], np.broadcast_to(x[:, None], used.shape)[used], bins)
        x *= wanted / np.maximum(gather(made), 1e-12)
    return x


def longer_patterns(counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Patterns of four and more lengths, drawn as often as they occur, with a last one that fills the sequence."""
    size, lengths = len(counts) - 1, np.arange(len(counts))
    width = max(3, int(2 * size * counts.sum() / (counts @ lengths)))
    drawn = rng.choice(lengths, (max(1, DRAWN // width), min(width, size)), p=counts / counts.sum())
    rest = size - np.cumsum(drawn, axis=1)
    fills = (rest > 0) & (counts[np.maximum(rest, 0)] > 0)
    fills[:, :2] = False
    drawn, rest, fills = (x[fills.any(axis=1)] for x in (drawn, rest, fills))
    last = fills.shape[1] - 1 - np.argmax(fills[:, ::-1], axis=1)
    drawn[np.arange(fills.shape[1]) > last[:, None]] = 0
    patterns = np.column_stack([drawn, rest[np.arange(len(rest)), last]])
    return np.unique(-np.sort(-patterns, axis=1), axis=0)[:, : last.max(initial=1) + 2]


def plan_sequences(counts: np.ndarray, triples: int = TRIPLES) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and their repeats, which use up ``counts`` exactly.

    ``counts[n]`` is the number of pieces of n tokens; the last index is the
    length of a sequence.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...], repeats: float) -> None:
        need = Counter(pattern)
        repeats = min(int(repeats), *(int(left[n]) // k for n, k in need.items()))
        if repeats > 0:
            plan.append((pattern, repeats))
            for n, k in need.items():
                left[n] -= k * repeats

    use((size,), left[size])
    if left.any() and size > 3:
        rng = np.random.default_rng(0)
        pairs = [(n, size - n, 0) for n in range(1, size // 2 + 1)]
        first, second = rng.integers(1, size - 1, (2, triples))
        fits = first + second < size
        patterns = np.array(pairs + list(zip(first[fits], second[fits], size - first[fits] - second[fits])))
        patterns = patterns[(left[patterns] > 0).sum(axis=1) == (patterns > 0).sum(axis=1)]
        longer = longer_patterns(left, rng)
        patterns = np.concatenate([np.pad(p, ((0, 0), (0, max(3, longer.shape[1]) - p.shape[1]))) for p in (patterns, longer)])
        if len(patterns):
            repeats = fit_repeats(left, patterns)
            for k in np.argsort(-repeats, kind="stable"):
                use(tuple(int(n) for n in patterns[k] if n), repeats[k])
    while left.any():
        spare, pattern, free = left.copy(), [], size
        while free and (fitting := np.flatnonzero(spare[: free + 1])).size:
            n = int(fitting[-1])
            pattern.append(n)
            spare[n] -= 1
            free -= n
        use(tuple(pattern), left.max())
    return plan


def token_pieces(docs: DataFrame, sequence_tokens: int, tokenizer_dir: str | None, end_id: int) -> DataFrame:
    """Each document's pieces with their lengths and checksums, counted within the task by length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        from pyspark import TaskContext

        encoder, part = text.process_encoder(tokenizer_dir), TaskContext.get().partitionId()
        seen, end = Counter(), np.array([end_id], np.uint32)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for some in text.chunks(rows, lambda r: len(r[1] or ""), 2_000_000):
                out = []
                for (doc_id, _), ids in zip(some, encoder([t for _, t in some])):
                    ids = np.concatenate([ids, end]).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % sequence_tokens + 1, len(ids) + 1, sequence_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        out.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b]), part, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                               pa.int64(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def pack_documents(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None,
                   end_id: int = text.END_OF_DOCUMENT) -> DataFrame:
    """A place in a training sequence for every piece of every document.

    Takes doc_id and text; other columns are ignored. A document is its token ids and
    the end id; a null text has the end id only. Longer ones than a sequence are cut
    into full sequences, with the shorter piece first. Returns doc_id, piece, start (the
    document's ids before the piece), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), sequence_id, offset. Rows that share a doc_id each have
    their own pieces. No documents give no rows.
    """
    spark = docs.sparkSession
    pieces = text.saved(token_pieces(docs, sequence_tokens, tokenizer_dir, end_id), "packing")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    taken, slots, sequence = Counter(), [], 0
    for pattern, repeats in plan_sequences(counts):
        offset = 0
        for n in pattern:
            slots.append((n, taken[n], taken[n] + repeats, sequence - taken[n], offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    # As many slots as the patterns have lengths: bounded by the sequence length, not by the corpus.
    slots = F.broadcast(spark.createDataFrame(
        slots, "length bigint, first bigint, last bigint, shift bigint, offset bigint"))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    return (ranked.join(slots, (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("last")))
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(text.documents(spark, data_dir))
