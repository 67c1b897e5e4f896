"""Token ids on disk as compressed byte planes.

Documents are encoded in ascending id order. Fixed-size blocks of ids are
transposed, so that all lowest bytes stand together, then all second bytes,
and so on; each plane is compressed with zstandard. High bytes of ids from a
small vocabulary are nearly constant, so their planes shrink to almost nothing.

The dataset is a Parquet folder with one row for each chunk of documents:

- ``shard``, ``chunk``: shards follow each other in document order, chunks
  within their shard;
- ``before``: ids in the shard's earlier chunks;
- ``doc_ids``, ``lengths``: the chunk's documents and how many ids each has;
- ``plane_sizes``: compressed bytes of each plane, four for each block;
- ``planes``: the planes one after the other.

Spark commits the rows, so a lost executor leaves no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text
from netlens.session import run_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNK = ("shard int, chunk int, before bigint, doc_ids array<bigint>, lengths array<bigint>, "
         "plane_sizes array<int>, planes binary")


def pack_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Sizes and bytes of the compressed planes of unsigned 32-bit ids."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=1)
    planes = []
    for at in range(0, len(ids), block_ids):
        block = ids[at : at + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [packer.compress(np.ascontiguousarray(block[:, k])) for k in range(4)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    import zstandard

    reader, at, columns = zstandard.ZstdDecompressor(), 0, []
    for n in sizes:
        columns.append(np.frombuffer(reader.decompress(planes[at : at + n]), np.uint8))
        at += n
    blocks = [np.stack(columns[k : k + 4], axis=1).reshape(-1).view("<u4") for k in range(0, len(columns), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_planes(docs: DataFrame, path: str, tokenizer_dir: str | None = None,
                       end_id: int = text.END_OF_DOCUMENT, chunk_ids: int = CHUNK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write the dataset to ``path``.

    A null text counts as empty: such a document has the end id only. Rows
    with the same doc_id stay separate, in the order of their texts; a null
    doc_id comes first. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = text.process_encoder(tokenizer_dir), TaskContext.get().partitionId()
        chunk = before = count = 0
        doc_ids, held = [], []

        def row() -> pa.RecordBatch:
            sizes, planes = pack_planes(np.concatenate(held))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(x) for x in held]], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int32())), pa.array([planes], pa.binary())],
                names=["shard", "chunk", "before", "doc_ids", "lengths", "plane_sizes", "planes"])

        end = np.array([end_id], np.uint32)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for part in text.chunks(rows, lambda r: len(r[1] or ""), 2_000_000):
                for (doc_id, _), ids in zip(part, encoder([t for _, t in part])):
                    doc_ids.append(doc_id)
                    held.append(np.concatenate([ids, end]))
                    count += len(held[-1])
                    if count >= chunk_ids:
                        yield row()
                        chunk, before, count, doc_ids, held = chunk + 1, before + count, 0, [], []
        if held:
            yield row()

    (docs.select("doc_id", "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, CHUNK)
     .write.option("compression", "none").parquet(path))


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dataset: doc_id, start (ids of all documents before it), ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNK).parquet(path)
    # One row for each shard: as many as the writing job had partitions.
    totals = chunks.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n")).collect()
    starts, at = {}, 0
    for shard, n in sorted(totals):
        starts[shard], at = at, at + n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, doc_ids, lengths, sizes, planes = (c[row].as_py() for c in batch.columns)
                ids, ends = unpack_planes(sizes, planes), np.cumsum(lengths)
                first = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts[shard] + before + first, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return (chunks.select("shard", "before", "doc_ids", "lengths", "plane_sizes", "planes")
            .mapInArrow(decode, "doc_id bigint, start bigint, ids binary"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token planes, reads them back and describes each document's ids."""
    path = f"{run_folder(spark, 'token-planes')}/ids"
    write_token_planes(text.documents(spark, data_dir), path)
    return read_token_planes(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
