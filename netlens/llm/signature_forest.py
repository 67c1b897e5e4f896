"""Near-duplicate documents by a forest of sorted signatures.

A document is its set of word shingles, and its signature the least value of many hash
functions over the set. Two signatures agree at a place as often as the sets are alike.
Each tree of the forest reads the signatures from another place on, so that documents
sharing the first values of a tree, a region, are candidates.

First the signatures are sorted in a few of these orders, and every document is compared
with its neighbour, which has the longest common prefix: however many copies fill a
region, they are told apart as deep as needed. Then the documents of each region are
compared with its centre. That joins most groups. Regions whose documents are still in
different groups are compared across the groups, the closest documents of two groups
first, and the others only where these were no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text
from netlens.llm.components import connected_components
from netlens.llm.near_duplicates import Shingler, verified

SHINGLE_WORDS = 2
PERCENT = 80
#: With 80% in common, two sets share no region of any tree once in 20 million pairs.
TREES, DEPTH = 32, 4
VALUES = TREES * DEPTH
#: The trees in whose order neighbours are compared, and how far their signatures are sorted.
ORDERS, SORTED = (0, 10, 20), 32
#: The deviations by which the signatures of a linked pair may differ from the mean.
DEVIATIONS = 7


class Signer:
    """Signatures of sets of hashed shingles."""

    def __init__(self):
        rng = np.random.default_rng(7)
        self.factor = rng.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offset = rng.integers(0, 2**63, VALUES, dtype=np.uint64)
        self.tree = rng.integers(0, 2**63, TREES, dtype=np.uint64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(VALUES, 2**64 - 1, np.uint64)
        for at in range(0, len(shingles), 1024):
            np.minimum(least, (shingles[at : at + 1024, None] * self.factor + self.offset).min(axis=0), out=least)
        return text.mix(least)

    def regions(self, signature: np.ndarray) -> np.ndarray:
        """For each tree a hash of the signature's first values in it."""
        found = self.tree
        for value in signature.reshape(TREES, DEPTH).T:
            found = text.mix(found * np.uint64(0xBF58476D1CE4E5B9) + value)
        return found


SIGNED = ("key bigint, doc_id bigint, n_shingles bigint, set_xor bigint, set_sum bigint, regions array<bigint>, "
          "bits array<bigint>, signature binary")


def signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's set size, two checksums of the set, its regions, and a bit and a byte of each signature value."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signer = Shingler(shingle_words), Signer()
        for batch in batches:
            found = []
            for value in batch.column(2):
                s = shingler(value.as_py())
                if len(s):
                    signature = signer(s)
                    low = signature.astype(np.uint8)
                    found.append((len(s), np.bitwise_xor.reduce(s).view(np.int64), text.mix(s).sum(dtype=np.uint64).view(np.int64),
                                  signer.regions(signature).view(np.int64), np.packbits(low & 1).view(np.int64), low.tobytes()))
                else:
                    found.append((0, 0, 0, [], [], b""))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([r[k] for r in found], t) for k, t in enumerate(types))],
                names=[part.split()[0] for part in SIGNED.split(", ")])

    return docs.select("key", F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, SIGNED)


def most_different(percent: int) -> int:
    """In how many places the bits of a linked pair can differ."""
    p = (1 - percent / 100) / 2
    return int(VALUES * p + DEVIATIONS * (VALUES * p * (1 - p)) ** 0.5)


def neighbours(sets: DataFrame, tree: int, percent: int) -> DataFrame:
    """Pairs (a, b) that follow each other in a tree's order and may be linked.

    Spark deals the order to tasks by ranges, so even one large group of copies is split.
    The pair where two ranges meet is left to the comparison of regions.
    """
    limit = most_different(percent)
    start = tree * DEPTH
    order = F.substring(F.concat(F.substring("signature", start + 1, VALUES), F.substring("signature", 1, start)), 1, SORTED)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits = np.zeros(0, np.int64), np.zeros((0, VALUES // 8), np.uint8)
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            own = np.array([b.as_py() for b in batch.column(1)], np.int64).reshape(-1, VALUES // 64)
            bits = np.concatenate([bits, own.view(np.uint8)])
            near = np.flatnonzero(np.bitwise_count(bits[1:] ^ bits[:-1]).sum(axis=1) <= limit)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(key[near], key[near + 1])),
                                              pa.array(np.maximum(key[near], key[near + 1]))], names=["a", "b"])
            key, bits = key[-1:], bits[-1:]

    return (sets.select(order.alias("order"), "key", "bits").repartitionByRange("order", "key")
            .sortWithinPartitions("order", "key").select("key", "bits").mapInArrow(pairs, "a bigint, b bigint"))


def _different(one: str, other: str) -> Column:
    """In how many places two signatures' bits differ."""
    return sum(F.bit_count(F.col(one)[k].bitwiseXOR(F.col(other)[k])) for k in range(VALUES // 64))


def grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the group that the links found so far put each into, and the group's size."""
    found = text.saved(connected_components(links), "signature-forest")
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    found = found.join(sizes, "component").select(F.col("node").alias("key"), F.col("component").alias("group"), "size")
    return (sets.join(found, "key", "left").withColumn("group", F.coalesce("group", "key"))
            .withColumn("size", F.coalesce("size", F.lit(1))))


def mixed_regions(sets: DataFrame) -> DataFrame:
    """The members of the regions whose documents are in different groups, with the region's largest group and its size."""
    members = sets.select("key", "group", "size", "n_shingles", "bits", F.explode("regions").alias("region"))
    mixed = (members.groupBy("region").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("crowd"),
                                           F.max(F.struct("size", "group")).alias("largest"))
             .where("x <> y").select("region", "crowd", F.col("largest.group").alias("largest")))
    return text.saved(members.join(mixed, "region"), "signature-forest")


def _candidates(one: DataFrame, members: DataFrame, condition: Column, percent: int) -> DataFrame:
    """Pairs (a, b) of one region and different groups that may be linked, with their ``difference``."""
    one = one.select("region", *(F.col(c).alias(f"own_{c}") for c in ("key", "group", "n_shingles", "bits")))
    alike = 100 * F.least("n_shingles", "own_n_shingles") >= percent * F.greatest("n_shingles", "own_n_shingles")
    difference = _different("bits", "own_bits")
    return (one.join(members, "region")
            .where((F.col("group") != F.col("own_group")) & condition & alike & (difference <= most_different(percent)))
            .select(F.least("key", "own_key").alias("a"), F.greatest("key", "own_key").alias("b"), difference.alias("difference"))
            .distinct())


def with_centres(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each region's members with its centre.

    The centre is the document that shares its regions with the most others. The text that many
    edited copies stem from is one: each copy is like it, though the copies may not be like each other.
    """
    crowds = members.groupBy("key").agg(F.sum("crowd").alias("met"))
    centre = F.max(F.struct("met", "key", "group", "n_shingles", "bits")).alias("centre")
    centres = members.join(crowds, "key").groupBy("region").agg(centre).select("region", "centre.*")
    return _candidates(centres, members, F.lit(True), percent).select("a", "b")


def across_groups(members: DataFrame, percent: int) -> DataFrame:
    """All pairs across the groups of a region; its largest group is not compared within itself."""
    once = (F.col("group") == F.col("largest")) | (F.col("own_key") < F.col("key"))
    return _candidates(members.where("group <> largest"), members, once, percent)


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have ``percent`` of their union in common;
    component_id is the smallest doc_id that links reach, and its document is the one to
    keep. Null, empty and blank texts have no shingles and no links. Rows are told apart by
    doc_id and text, so different texts may share a doc_id; a group in which no row has a
    doc_id has no component_id, and its rows count as kept. Other columns are ignored.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    rows = text.saved(signed(docs, shingle_words), "signature-forest")
    same = ["n_shingles", "set_xor", "set_sum"]
    classes = rows.where("n_shingles > 0").groupBy(same).agg(F.min("key").alias("class"))
    sets = text.saved(rows.join(classes.select(F.col("class").alias("key")), "key", "left_semi").dropDuplicates(["key"]),
                      "signature-forest")

    def confirmed(pairs: DataFrame) -> DataFrame:
        texts = docs.select(F.col("key").alias("doc_id"), "text").dropDuplicates(["doc_id"])
        return text.saved(verified(text.saved(pairs, "signature-forest"), texts, percent, shingle_words), "signature-forest")

    pairs = neighbours(sets, ORDERS[0], percent)
    for tree in ORDERS[1:]:
        pairs = pairs.union(neighbours(sets, tree, percent))
    links = confirmed(pairs.distinct())
    members = mixed_regions(grouped(sets, links))
    links = links.union(confirmed(with_centres(members, percent)))
    placed = text.saved(grouped(sets, links), "signature-forest")
    pairs = text.saved(across_groups(mixed_regions(placed), percent), "signature-forest")

    def between(state: DataFrame) -> DataFrame:
        """The pairs whose documents are in different groups."""
        groups = state.select("key", "group")
        return (pairs.join(groups.toDF("a", "x"), "a").join(groups.toDF("b", "y"), "b").where("x <> y")
                .select("a", "b", "difference", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))

    closest = between(placed).groupBy("x", "y").agg(F.min(F.struct("difference", "a", "b")).alias("p")).select("p.a", "p.b")
    links = links.union(confirmed(closest))
    placed = text.saved(grouped(sets, links), "signature-forest")
    rest = between(placed).select("a", "b").join(closest, ["a", "b"], "left_anti")
    links = links.union(confirmed(rest))

    groups = grouped(sets, links).select(*same, "group")
    rows = rows.select("doc_id", *same).join(groups, same, "left")
    least = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = rows.join(least, "group", "left").withColumn(
        "component_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicates(text.documents(spark, data_dir))
