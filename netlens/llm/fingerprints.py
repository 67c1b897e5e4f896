"""Similarity digests of texts from their improbable features.

Each window of 64 bytes is ranked by how unusual its entropy is. A window that
is the most unusual one of many neighbourhoods is a feature. Features are
hashed into Bloom filters; a full filter is followed by the next. Texts that
share passages share features, and so bits, wherever the passages stand.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text

WINDOW = 64
#: A window is a feature if it is the rarest in so many of the neighbourhoods that it stands in.
POPULARITY = 16
#: The entropy in bits of most 64-byte windows of prose, and the least that a feature must have.
TYPICAL_ENTROPY, LEAST_ENTROPY = 4.1, 2.0
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
BLOCK = 1 << 16


def window_entropy(x: np.ndarray) -> np.ndarray:
    """Shannon entropy of each window of the bytes ``x``, in bits."""
    before, after = np.zeros(len(x), np.uint8), np.zeros(len(x), np.uint8)
    for lag in range(1, WINDOW):
        same = x[lag:] == x[:-lag]
        before[lag:] += same
        after[:-lag] += same
    # With c equal bytes in the window already, one more adds step[c] to the sum of c * log2(c).
    c = np.arange(WINDOW + 1)
    step = np.diff(c * np.log2(np.maximum(c, 1)), append=0)
    total = np.zeros(len(x) - WINDOW + 1)
    seen = np.zeros(256, int)
    np.add.at(seen, x[:WINDOW], 1)
    total[0] = (seen * np.log2(np.maximum(seen, 1))).sum()
    total[1:] = step[before[WINDOW:]] - step[after[: -WINDOW]]
    return np.log2(WINDOW) - np.cumsum(total) / WINDOW


def features(data: bytes) -> np.ndarray:
    """Hashes of the text's features in order; a text without any is one feature itself."""
    found = []
    for at in range(0, len(data) - WINDOW + 1, BLOCK):
        x = np.frombuffer(data, np.uint8, min(len(data) - at, BLOCK + 2 * WINDOW), at)
        entropy = window_entropy(x)
        rarity = np.where(entropy < LEAST_ENTROPY, 0, np.abs(entropy - TYPICAL_ENTROPY) * 1e6 + 1).astype(np.int64)
        rarest = ((1 << 23) - rarity << 20) | np.arange(len(x) - WINDOW + 1)
        width = 1
        while width < WINDOW and len(rarest) > width:
            rarest = np.minimum(rarest[:-width], rarest[width:])
            width *= 2
        place, times = np.unique(rarest & ((1 << 20) - 1), return_counts=True)
        place = place[(times >= POPULARITY) & (rarity[place] > 0) & (place < BLOCK)]
        parts = x[place[:, None] + np.arange(WINDOW)].view(np.uint64)
        h = np.zeros(len(place), np.uint64)
        for k in range(parts.shape[1]):
            h = text.mix(h + parts[:, k] * np.uint64(2 * k + 3))
        found.append(h)
    found = np.concatenate(found) if found else np.zeros(0, np.uint64)
    if not len(found) and data:
        return np.frombuffer(hashlib.blake2b(data, digest_size=8).digest(), np.uint64)
    return found


def digest(data: bytes) -> np.ndarray:
    """The text's chain of Bloom filters, a row of bits for each; an empty text has none."""
    hashes = features(data)
    chain = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        chain[row, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return chain


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How much of the shorter chain's bits the other has beyond chance, 0 to 1; two empty chains are alike."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if (len(one), one.sum()) > (len(other), other.sum()):
        one, other = other, one
    own, others = one.sum(axis=1), other.sum(axis=1).astype(np.float32)
    total, right = 0.0, other.T.astype(np.float32)
    for row, bits in zip(one, own):
        common, fewer = row.astype(np.float32) @ right, np.minimum(bits, others)
        # As many common bits as unrelated filters may well have count for nothing.
        chance = bits * others / FILTER_BITS
        chance = np.minimum(chance + 3 * np.sqrt(chance), fewer - 1)
        total += bits * float(np.clip((common - chance) / np.maximum(fewer - chance, 1e-9), 0, 1).max())
    return min(1.0, total / float(own.sum()))


def written(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain).tobytes()).decode()


def with_successors(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt out in order of doc_id, each part followed by the next part's first row.

    The first row of all follows the last part. ``follows`` marks these added rows; there is
    one part for each shuffle partition at most.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place"))
    cuts = sorted(set(rows.approxQuantile("place", [k / parts for k in range(1, parts)], 0.001))) if parts > 1 else []
    rows = (Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="place", outputCol="part").transform(rows)
            if cuts else rows.withColumn("part", F.lit(0.0)))
    heads = sorted(rows.groupBy("part").agg(F.min("place")).collect())
    # One row for each part.
    heads = F.broadcast(spark.createDataFrame(
        [(place, heads[k - 1][0]) for k, (_, place) in enumerate(heads)], "place double, previous double"))
    copies = F.array(F.struct("part", F.lit(False).alias("follows")), F.struct(F.col("previous").alias("part"), F.lit(True).alias("follows")))
    return (rows.join(heads, "place", "left").select("doc_id", "text", F.explode(copies).alias("to"))
            .where("to.part is not null")
            .select("doc_id", "text", F.col("to.part").cast("int").alias("part"), "to.follows")
            .repartitionById(len(cuts) + 1, "part").sortWithinPartitions("follows", "doc_id", "text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Digests of every document and of an edited form of it, and how alike they are.

    In the edited text the second half (of an odd number of characters, the smaller half)
    is replaced by as many characters from the start of the next document, in order of doc_id; the
    first document follows the last. Takes doc_id and text; a null text counts as empty, rows
    with equal doc_id follow each other in order of their texts, and a null doc_id comes first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, False
        for batch in batches:
            rows = []
            for doc, value, follows in zip(*(c.to_pylist() for c in batch.columns)):
                if done:
                    break
                value = value or ""
                chain = digest(value.encode("utf-8", "surrogatepass"))
                if held:
                    last, before, own = held
                    half = len(before) // 2
                    edited = (before[: len(before) - half] + value[:half]).encode("utf-8", "surrogatepass")
                    other = digest(edited)
                    rows.append((last, len(before), hashlib.sha256(edited).hexdigest(), written(own), written(other),
                                 likeness(own, other), likeness(own, chain)))
                held, done = (doc, value, chain), follows
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

    return with_successors(docs).select("doc_id", "text", "follows").mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with its edited form and its successor."""
    return compare_with_next(text.documents(spark, data_dir))
