"""Language identification by compression.

For each language a sample of its text is a raw-content dictionary for
zstandard. A text is compressed once with each dictionary; the language whose
dictionary gives the smallest output is the answer, and the lead over the
runner-up tells how sure it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.llm import text

UNDETERMINED = "und"
SAMPLE_TEXTS = 400
#: Texts of more characters are sampled only where a language has too few others.
SAMPLE_CHARS = 20_000
NARROW_MARGIN = 0.005
#: Longer texts are compressed in pieces of this many bytes, whose sizes are added up.
PIECE = 1 << 14
LEVEL = 3
ADDED = ("lang_pred", "score", "rejected")


def letters(value: str) -> bytes:
    """The text's words in their order, lower-cased, without ASCII signs and digits."""
    return b" " + b" ".join(value.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "


_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def train_dictionaries(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                       sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (lang, text).

    It is made from ``sample_texts`` whole texts a language, chosen by a hash of their
    content, those of up to ``sample_chars`` characters first. Rows without language or text
    are skipped. The languages are few, so their samples fit the driver.
    """
    first = Window.partitionBy("lang").orderBy(F.length("text") > sample_chars, "h", "text")
    rows = (labelled.where("lang is not null and text is not null")
            .select("lang", F.xxhash64("text").alias("h"), "text")
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_texts))
    found: dict[str, list[bytes]] = {}
    for lang, sample in sorted(rows.select("lang", "text").collect()):
        found.setdefault(lang, []).append(letters(sample))
    return {lang: b"".join(samples) for lang, samples in found.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW_MARGIN) -> DataFrame:
    """``docs`` with lang_pred, score and rejected.

    ``score`` is the share by which the best dictionary's output is smaller than the
    runner-up's, 0 to 1. ``rejected`` marks a lead under ``narrow`` and texts without a
    language: a null text, or one without any letter, gets ``und`` and score 0. Columns of
    these names in ``docs`` are replaced. With no dictionaries every text gets ``und``.
    """
    langs = sorted(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packers = []
        for lang in langs:
            sample = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=sample, write_checksum=False))

        def best(value: str | None) -> tuple[str, float]:
            if not langs or not value or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0
            data = letters(value)
            pieces = [data[k : k + PIECE] for k in range(0, len(data), PIECE)]
            sizes = sorted((sum(len(p.compress(x)) for x in pieces), lang) for p, lang in zip(packers, langs))
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for batch in batches:
            found = [best(value.as_py()) for value in batch.column("text")]
            names = [*(n for n in batch.schema.names if n not in ADDED), *ADDED]
            columns = [batch.column(n) for n in names[:-3]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64()),
                 pa.array([x == UNDETERMINED or s < narrow for x, s in found], pa.bool_())], names=names)

    kept = docs.drop(*ADDED)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL("lang_pred string, score double, rejected boolean").fields])
    return kept.mapInArrow(classify, schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that training never sees.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = text.documents(spark, data_dir).select("doc_id", "lang", "text", held_out.alias("held_out"))
    dictionaries = train_dictionaries(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), dictionaries).drop("text")
