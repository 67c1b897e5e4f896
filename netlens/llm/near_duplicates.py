"""Near-duplicate documents by a join on parity sketches.

A document is its set of word shingles. The shingles are dealt by hash to the
words of a sketch, and each word is the XOR of the shingles it got, so two
sketches differ in no more words than the sets have different shingles. Sets as
alike as asked for differ in so few that a known number of words must be equal.
One of these is then left when each sketch drops one word fewer than that, its
most common ones: an equality join on (size band, word number, word) over the
others finds the candidates, without the passages that many documents share.
Their exact Jaccard similarity is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm import text
from netlens.llm.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
#: The deviations by which the sketches of a linked pair may differ in more words than on average: one pair in a billion.
DEVIATIONS = 6.5
#: The least share of a sketch's words, and their least number, that are equal in alike sets.
EQUAL_SHARE, EQUAL_WORDS = 0.05, 12
#: Each shingle turns over one of so many bits of a set's parity.
PARITY_BITS = 512
#: A leader's candidates are compared in this many tasks.
SALTS = 16


def equal_words(size: int, filled: float, words: int, percent: int) -> int:
    """How many of the ``filled`` words of a set's sketch are equal in that of any set alike enough.

    ``words`` is the number of words that shingles are dealt to; 0: one for each shingle.
    """
    if not words:
        return -(-percent * size // 100)
    # A shingle that the set lacks costs more likeness than one it has alone, but may meet an empty word.
    different = size * (100 - percent) / 100 * max(1, filled * 100 / (words * percent))
    untouched = math.exp(-different / words)
    spread = math.sqrt(words * (untouched - (1 + different / words) * untouched**2))
    touched = words * (1 - untouched) + DEVIATIONS * spread + 1
    return int(filled - min(touched, size * (100 - percent) / percent))


def sketch_words(band: int, percent: int) -> int:
    """How many words the sketches of sets with 2^band to 2^(band+1) shingles have; 0: one for each shingle."""
    for words in range(8, 2**band):
        filled = {size: words * (1 - math.exp(-size / words)) for size in (2**band, 2 ** (band + 1))}
        if all(equal_words(size, n, words, percent) >= max(EQUAL_WORDS, EQUAL_SHARE * n) for size, n in filled.items()):
            return words
    return 0


def sketch(shingles: np.ndarray, percent: int, sizes: dict[int, int]) -> tuple[np.ndarray, list[int]]:
    """The sketch words of a set of hashed shingles as join keys, and how many are equal in alike sets.

    ``sizes`` remembers the number of words by size band.

    A pair is joined in the size band of its larger set, so a set that may have a
    partner in the next band has keys for that one too. A key's last bit is that of its
    band, and the numbers of equal words stand in the order of that bit.
    """
    equal = [0, 0]
    if not len(shingles):
        return np.zeros(0, np.uint64), equal
    band = len(shingles).bit_length() - 1
    keys = []
    for b in {band, (len(shingles) * 100 // percent).bit_length() - 1}:
        if b not in sizes:
            sizes[b] = sketch_words(b, percent)
        words = sizes[b]
        if words:
            number = (shingles >> np.uint64(16)) % np.uint64(words)
            order = np.argsort(number, kind="stable")
            number = number[order]
            first = np.flatnonzero(np.diff(number, prepend=number[0] + np.uint64(1)))
            word = np.bitwise_xor.reduceat(shingles[order], first) + number[first]
        else:
            word = shingles
        equal[b % 2] = max(1, equal_words(len(shingles), len(word), words, percent))
        word = text.mix(word ^ np.uint64((b + 1) * 0x9E3779B97F4A7C15 % 2**64))
        keys.append(word & ~np.uint64(1) | np.uint64(b % 2))
    return np.concatenate(keys), equal


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that two sets differ in at most as often as they have different shingles."""
    turned = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits((turned & 1).astype(np.uint8)).view(np.int64)


class Shingler:
    """Sets of hashed word shingles; fewer words than a shingle has count as one shingle."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words, self.hasher = words, text.WordHasher()
        self.factor = np.cumprod(np.full(words, 0xBF58476D1CE4E5B9, np.uint64))

    def __call__(self, value: str | None) -> np.ndarray:
        hashes, _ = self.hasher((value or "").encode("utf-8", "surrogatepass"))
        k = min(self.words, len(hashes))
        if not k:
            return hashes
        total = np.full(len(hashes) - k + 1, k, np.uint64)
        for j in range(k):
            total += hashes[j : len(hashes) - k + 1 + j] * self.factor[j]
        return np.unique(text.mix(total))


def sketched(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """For rows of ``docs`` (key, doc_id, text) n_shingles, two checksums that stand for the set, its sketch and its parity."""
    schema = ("key bigint, doc_id bigint, n_shingles bigint, set_xor bigint, set_sum bigint, words array<bigint>, "
              "equal array<int>, parity array<bigint>")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, bands = Shingler(shingle_words), {}
        for batch in batches:
            sizes, xors, sums, words, equal, bits = [], [], [], [], [], []
            for value in batch.column(2):
                s = shingler(value.as_py())
                sizes.append(len(s))
                xors.append(np.bitwise_xor.reduce(s) if len(s) else np.uint64(0))
                sums.append(np.sum(text.mix(s)) if len(s) else np.uint64(0))
                own, least = sketch(s, percent, bands)
                words.append(own)
                equal.append(least)
                bits.append(parity(s))
            ends = np.cumsum([0, *map(len, words)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(np.array(xors, np.uint64).view(np.int64)), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *words]).view(np.int64))),
                 pa.array(equal, pa.list_(pa.int32())), pa.array(bits, pa.list_(pa.int64()))],
                names=[part.split()[0] for part in schema.split(", ")])

    return docs.select("key", F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, schema)


def verified(pairs: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are alike enough.

    The texts of b are read one after the other against the text of their a.
    """
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    wanted = pairs.select("a", "salt", "b").union(pairs.select("a", "salt", F.col("a").alias("b")).distinct())
    rows = wanted.join(texts, wanted["b"] == texts["id"]).select("a", "salt", "b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, leader, own = Shingler(shingle_words), None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, value in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                s = shingler(value)
                if a == b:
                    leader, own = a, s
                elif a == leader:
                    both = len(np.intersect1d(own, s, assume_unique=True))
                    if 100 * both >= percent * (len(own) + len(s) - both):
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return (rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("a") != F.col("b"), "b")
            .mapInArrow(compare, "a bigint, b bigint"))


def rare_words(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """word, id, n and parity of the shared sketch words that an alike pair of ``classes`` can't do without.

    Of words that the same classes hold, one is enough.
    """
    # Both uses read one shuffle, as they have the same columns and conditions.
    words = (sketches.where("set is not null and doc_id is not null").select("set", F.explode("words").alias("word"))
             .where("word is not null").repartition("word"))
    often = (words.groupBy("word").agg(F.count("set").alias("holders"), F.min("set").alias("x"), F.max("set").alias("y"))
             .where("x <> y").select("word", "holders"))
    shared = words.join(often, "word").join(classes.select("set", "equal"), "set")
    commonest = Window.partitionBy("set", "band").orderBy(F.desc("holders"), "word")
    rare = text.saved(shared.withColumn("band", F.when(F.col("word") % 2 == 0, 0).otherwise(1))
                      .withColumn("place", F.dense_rank().over(commonest))
                      .where(F.col("place") >= F.get("equal", F.col("band"))).select("word", "set").distinct(), "near-duplicates")
    holders = [F.count("*").alias("holders"), *(F.bit_xor(F.xxhash64("set", F.lit(k))).alias(f"sum_{k}") for k in (0, 1))]
    groups = (rare.groupBy("word").agg(*holders).where("holders > 1")
              .groupBy("holders", "sum_0", "sum_1").agg(F.min("word").alias("word")).select("word"))
    return text.saved(rare.join(groups, "word").join(classes, "set").select("word", "id", "n", "parity"), "near-duplicates")


def can_be_alike(percent: int) -> Column:
    """Whether the sizes and parities of a set and an ``own_`` one allow for enough in common.

    Parities differ in no more places than the sets have different shingles.
    """
    different = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("own_parity")[k])) for k in range(PARITY_BITS // 64))
    return ((100 * F.least("n", "own_n") >= percent * F.greatest("n", "own_n"))
            & ((100 + percent) * different <= (100 - percent) * (F.col("n") + F.col("own_n"))))


def _pairs(own: DataFrame, held: DataFrame, condition: Column, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with an equal word that can be alike enough."""
    own = own.select("word", *(F.col(c).alias(f"own_{c}") for c in own.columns if c != "word"))
    return (own.join(held, "word").where(condition & can_be_alike(percent))
            .select(F.least("id", "own_id").alias("a"), F.greatest("id", "own_id").alias("b")).distinct())


def with_centres(held: DataFrame, percent: int) -> DataFrame:
    """Pairs of each word's holders with the one that holds the most words.

    The text that many edited copies stem from is one: each copy is like it.
    """
    met = held.groupBy("id").agg(F.count("*").alias("met"))
    centres = (held.join(met, "id").groupBy("word").agg(F.max(F.struct("met", "id", "n", "parity")).alias("centre"))
               .select("word", "centre.id", "centre.n", "centre.parity"))
    return _pairs(centres, held, F.col("id") != F.col("own_id"), percent)


def across_components(held: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) with an equal sketch word that are in different components and can be alike enough.

    The component most seen among a word's holders is not compared within itself.
    """
    held = (held.join(components.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    mixed = (held.groupBy("word", "component").agg(F.count("*").alias("n")).groupBy("word")
             .agg(F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("most"))
             .where("components > 1").select("word", F.col("most.component").alias("most")))
    held = text.saved(held.join(mixed, "word"), "near-duplicates")
    once = (F.col("component") == F.col("most")) | (F.col("own_id") < F.col("id"))
    own = held.where("component <> most").drop("most")
    return _pairs(own, held, (F.col("component") != F.col("own_component")) & once, percent)


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have ``percent`` of their union in
    common; component_id is the smallest doc_id that links reach. Null, empty and blank
    texts have no shingles and no links. Other columns are ignored. Rows that repeat a
    doc_id are all returned, with the same component.

    Documents with equal sets are one class, and only one of the class goes on. The holders
    of an equal sketch word are compared with one of them first. That joins most groups; then all
    pairs across the components that are left are compared.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    sketches = text.saved(sketched(docs, percent, shingle_words).withColumn(
        "set", F.when(F.col("n_shingles") > 0, F.xxhash64("n_shingles", "set_xor", "set_sum"))).drop("set_xor", "set_sum"),
        "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").alias("class_id"), F.col("key").alias("id"), F.col("n_shingles").alias("n"), "equal", "parity"))
    classes = text.saved(sketches.where("set is not null and doc_id is not null").groupBy("set").agg(first.alias("first"))
                         .select("set", "first.*"), "near-duplicates")
    held = rare_words(sketches, classes)

    def confirmed(pairs: DataFrame) -> DataFrame:
        texts = docs.select(F.col("key").alias("doc_id"), "text")
        return text.saved(verified(text.saved(pairs, "near-duplicates"), texts, percent, shingle_words), "near-duplicates")

    tried = text.saved(with_centres(held, percent), "near-duplicates")
    links = confirmed(tried)
    rest = across_components(held, connected_components(links), percent).join(tried, ["a", "b"], "left_anti")
    links = links.union(confirmed(rest))

    names = classes.select("id", "class_id")
    links = (links.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    components = connected_components(links).withColumnRenamed("node", "class_id")
    classes = (classes.join(components, "class_id", "left")
               .select("set", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set").join(classes, "set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(text.documents(spark, data_dir))
