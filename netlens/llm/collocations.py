"""Phrases whose words stand together more often than chance: collocations per language.

The corpus is read twice. The first time every phrase occurrence is hashed and dealt to
hash partitions, each of which keeps a Misra-Gries summary with more counters than its
occurrences divided by the threshold. Summaries of parts can be merged, and no phrase
that reaches the threshold can fall out. The second time only phrases that a summary kept
are counted, now exactly and by their text. What the tasks are told about them is a table
of bits of fixed size: where very many phrases are frequent it lets others through as
well, and the exact counts leave these out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm import text

LONGEST = 5
LEAST = 100
TOP = 2000
#: Texts are joined to pieces of about this many bytes, and their phrases counted together.
JOINED = 1 << 22
#: Phrase occurrences that a task counts at once, and those meant for a hash partition.
COUNTED = 1 << 22
PARTITION = 1 << 24
#: A task passes its exact counts on when it has so many.
HELD = 400_000
#: A summary has this many times the counters it needs, so that little else is kept.
SPARE = 8
#: The bits of the table of kept phrases.
TABLE_BITS = 1 << 28

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(32 if c in _BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))


class Phrases:
    """The hashes of all phrases of 1 to ``longest`` words in texts of one language."""

    def __init__(self, longest: int):
        self.longest, self.hasher = longest, text.WordHasher()
        self.hasher.gap[list(_BREAKS)] = True
        self.breaks = np.zeros(256, bool)
        self.breaks[list(_BREAKS)] = True

    def __call__(self, lang: str, data: bytes) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
        """The words' places, and for each length the first words of the phrases and their hashes."""
        words, starts = self.hasher(data)
        seed = self.hasher(lang.encode().hex().encode())[0].sum(dtype=np.uint64)

        def lengths():
            piece = np.searchsorted(np.flatnonzero(self.breaks[np.frombuffer(data, np.uint8)]), starts)
            found = text.mix(words ^ seed)
            for n in range(1, min(self.longest, len(words)) + 1):
                if n > 1:
                    found = text.mix(found[:-1] * np.uint64(0xBF58476D1CE4E5B9) + words[n - 1 :])
                first = np.flatnonzero(piece[: len(found)] == piece[n - 1 :])
                yield n, first, found[first]

        return starts, lengths()


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts (lang, text) of one language joined by line feeds, which no phrase crosses."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = value.as_py()
            held.setdefault(lang, []).append(data)
            size += len(data)
            if size >= JOINED:
                yield from ((k, b"\n".join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


def merge(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Add up equal keys and shrink the summary to ``capacity`` counters; also by how much all were lowered."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1)) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    lowered = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    kept = counts > lowered
    return keys[kept], counts[kept] - lowered, lowered


def kept_phrases(texts: DataFrame, least: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of hash partitions, and the table of bits in which all frequent phrases are set."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Words of four bytes and more, the space included, with a phrase of each length at every one.
    parts = 1 << max(5, (size // 4 * longest // PARTITION).bit_length())
    shift, slice_bits = np.uint64(64 - parts.bit_length() + 1), max(8, TABLE_BITS // parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each hash partition the task's phrases: first those met once, then the others with their counts."""
        phrases, held, total = Phrases(longest), [], 0

        def counted() -> pa.RecordBatch:
            keys = np.concatenate(held)
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
            counts = np.diff(first, append=len(keys))
            keys = keys[first]
            ends = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            rows = []
            for part in range(parts):
                k, n = keys[ends[part] : ends[part + 1]].astype(np.uint32), counts[ends[part] : ends[part + 1]]
                if len(k):
                    once = n == 1
                    rows += [(part, int(n.sum()), None, None),
                             (part, None, np.concatenate([k[once], k[~once]]).tobytes(), n[~once].astype(np.uint32).tobytes())]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                names=["part", "mass", "keys", "counts"])

        for lang, data in joined(batches):
            for _, _, found in phrases(lang, data)[1]:
                held.append((found >> shift) << np.uint64(32) | found & np.uint64(0xFFFFFFFF))
                total += len(found)
            if total >= COUNTED:
                yield counted()
                held, total = [], 0
        if total:
            yield counted()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The kept phrases of each hash partition as a slice of the table; a partition's sizes come first."""
        part, mass, lowered = None, 0, 0
        keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

        def table() -> pa.RecordBatch:
            bits = np.zeros(slice_bits, bool)
            bits[keys[counts + lowered >= least].astype(np.uint64) * np.uint64(slice_bits) >> np.uint64(32)] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()])],
                                              names=["part", "bits"])

        for batch in batches:
            for own, size, k, n in zip(*(c for c in batch.columns)):
                if own.as_py() != part:
                    if part is not None:
                        yield table()
                    part, mass, lowered = own.as_py(), 0, 0
                    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
                if size.is_valid:
                    mass += size.as_py()
                    continue
                more, repeated = np.frombuffer(k.as_py(), np.uint32), np.frombuffer(n.as_py(), np.uint32)
                added = np.ones(len(more), np.int64)
                added[len(more) - len(repeated) :] = repeated
                keys, counts, by = merge(np.concatenate([keys, more]), np.concatenate([counts, added]),
                                         SPARE * (mass // least + 1))
                lowered += by
        if part is not None:
            yield table()

    slices = (texts.mapInArrow(count, "part int, mass bigint, keys binary, counts binary")
              .repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.col("mass").isNull())
              .mapInArrow(summarise, "part int, bits binary"))
    found = np.zeros(parts * slice_bits // 8, np.uint8)
    for part, bits in slices.collect():
        found[part * slice_bits // 8 : (part + 1) * slice_bits // 8] = np.frombuffer(bits, np.uint8)
    return parts, found


def phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, phrase, words and a, the exact count, of all words and phrases with ``least`` occurrences.

    A row without phrase has the number of all words of its language.
    """
    parts, found = kept_phrases(texts, least, longest)
    shift, slice_bits = np.uint64(64 - parts.bit_length() + 1), np.uint64(8 * len(found) // parts)
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, table = Phrases(longest), shared.value
        # A phrase's row by its hash, which also depends on the language; the language's own row has none.
        held: dict[int | str, list] = {}

        def counted() -> pa.RecordBatch:
            types = (pa.string(), pa.string(), pa.int32(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*held.values()), types)],
                                              names=["lang", "phrase", "words", "a"])

        for lang, data in joined(batches):
            starts, lengths = phrases(lang, data)
            held.setdefault(lang, [lang, None, 0, 0])[3] += len(starts)
            ends = np.append(starts, len(data))
            for words, first, hashes in lengths:
                bit = (hashes >> shift) * slice_bits + ((hashes & np.uint64(0xFFFFFFFF)) * slice_bits >> np.uint64(32))
                kept = np.flatnonzero(table[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8)) & 1)
                found, place, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                for key, at, n in zip(found.tolist(), first[kept[place]].tolist(), counts.tolist()):
                    if key in held:
                        held[key][3] += n
                        continue
                    phrase = data[ends[at] : ends[at + words]].translate(_PLAIN).replace(b"\t", b" ").split(b" ")
                    phrase = b" ".join([w for w in phrase if w][:words])
                    held[key] = [lang, phrase.decode("utf-8", "replace"), words, n]
            if len(held) > HELD:
                yield counted()
                held.clear()
        if held:
            yield counted()

    return (texts.mapInArrow(count, "lang string, phrase string, words int, a bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | F.col("phrase").isNull()))


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int | None = TOP) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each language, from ``docs`` (lang, text).

    A-Z count as a-z, words end at spaces and tabs, and no phrase crosses one of ``.,;:!?``
    or a line's end. a counts a phrase, l and r its two parts at the cut with the lowest
    score, n all words of the language, and the score is 1000 a n / (l r), rounded down. A
    phrase within a longer one that is as frequent is left out. Each language has its ``top``
    phrases by score, count and text, or all. Null texts are empty, a null lang is ``und``;
    repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = text.saved(phrase_counts(texts, least, longest), "collocations")
    known = counts.where("phrase is not null")
    candidates = known.where("words > 1").select("lang", "phrase", "words", "a", F.split("phrase", " ").alias("w"))

    def words(start, n):
        return F.array_join(F.slice("w", start, n), " ")

    # A phrase that holds another and is as frequent also has one between them, one word longer, that is.
    covered = (candidates.where("words > 2")
               .select("lang", F.explode(F.array(words(F.lit(1), F.col("words") - 1), words(F.lit(2), F.col("words") - 1))).alias("phrase"),
                       F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    candidates = (candidates.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
                  .join(counts.where("phrase is null").select("lang", F.col("a").alias("n")), "lang"))

    cuts = candidates.select("lang", "phrase", "a", "n", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", words(F.lit(1), F.col("k"))).withColumn("right", words(F.col("k") + 1, F.col("words") - F.col("k")))
    for part, c in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(c)), ["lang", part])
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) "
                   "div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of all documents."""
    return mine_collocations(text.documents(spark, data_dir))
