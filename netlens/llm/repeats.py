"""Removal of long byte strings that appeared earlier in the corpus.

Every window of ``length`` bytes has an anchor: the k-gram with the least hash
in it. Equal windows have equal anchors, so text around anchors that occur only
once has no repeats and stays where it is. The text around each other anchor is
sent to the anchor's task. There the collected texts' suffixes are sorted and
the Burrows-Wheeler transform is extended backwards, breadth first: this finds
where neighbouring suffixes part in order of increasing common prefix, and
stops at ``length``. Suffixes not parted by then start with equal windows, of
which all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text

REPEAT_BYTES = 100
GRAM = 20
BLOCK = 1 << 20
#: Text whose suffixes are sorted at once.
GATHERED_BYTES = 1 << 22


def anchored_runs(data: bytes, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes with the first and last start of the windows that share each anchor occurrence."""
    parts = []
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        h = np.frombuffer(data, np.uint8, min(len(data) - at, BLOCK + length - 1), at).astype(np.uint64)
        h, width = h + np.uint64(1), 1
        while width < gram:
            step = min(width, gram - width)
            h = text.mix(h[:-step] * np.uint64(0x100000001B3 + 2 * width) + h[step:])
            width += step
        # The position in the low bits makes the leftmost of equal grams the anchor.
        least = (h >> np.uint64(21) << np.uint64(21)) | np.arange(len(h), dtype=np.uint64)
        width, wanted = 1, length - gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        parts.append((h[anchor[first]], first + at, last + at))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def sorted_suffixes(x: np.ndarray, length: int) -> np.ndarray:
    """Suffix starts of the bytes ``x``, in the order of at least their first ``length`` bytes."""
    key, width = x.astype(np.uint64), 1
    while width < 8:
        key = (key << np.uint64(8 * width)) | np.append(key[width:], np.zeros(min(width, len(x)), np.uint64))[: len(x)]
        width *= 2
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(x), np.uint64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0) + 1
        if width >= length or rank.max() == len(x):
            return order
        after = np.append(rank[width:], np.zeros(min(width, len(x)), np.uint64))[: len(x)]
        key, width = rank * np.uint64(len(x) + 1) + after, 2 * width


def equal_windows(x: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in sorted order, and for each the number of its group of equal first ``length`` bytes."""
    order = sorted_suffixes(x, length)
    transform = x[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    back = np.empty(len(x), np.int64)
    back[by_byte] = np.arange(len(x))
    same = np.diff(transform[by_byte]) == 0
    before, after = np.full(len(x), -1), np.full(len(x), len(x))
    before[by_byte[1:][same]], after[by_byte[:-1][same]] = by_byte[:-1][same], by_byte[1:][same]

    parted = np.zeros(len(x) + 1, bool)
    parted[0] = True
    low, high = np.array([0]), np.array([len(x) - 1])
    for _ in range(length):
        size = high - low + 1
        shift = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(low - shift, size)
        # The first and last place of each byte in an interval bound the interval one byte longer.
        first = np.sort(back[at[before[at] < np.repeat(low, size)]])
        last = np.sort(back[at[after[at] > np.repeat(high, size)]])
        new = ~parted[last + 1]
        low, high = first[new], last[new]
        parted[high + 1] = True
        if not len(low):
            break
    return order, np.cumsum(parted[:-1])


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches of bytes under windows with these sorted starts."""
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def later_windows(runs: list[tuple], length: int) -> Iterator[tuple]:
    """(doc_id, version, start, end) of bytes in repeated windows of ``runs`` (doc_id, version, start, text)."""
    firsts: dict[bytes, tuple] = {}
    for doc, version, start, run in sorted(runs):
        held = firsts.setdefault(run, (doc, version, start))
        if held != (doc, version, start):
            yield doc, version, start, start + len(run)
    if len(firsts) < 2:
        return
    owner = np.repeat(np.arange(len(firsts)), [len(run) + 1 for run in firsts])
    begins = np.cumsum([0, *(len(run) + 1 for run in firsts)])
    order, group = equal_windows(np.frombuffer(b"\0".join([*firsts, b""]), np.uint8), length)
    whole = order + length < begins[owner[order] + 1]
    order, group = order[whole], group[whole]
    often = np.bincount(group, minlength=1)[group] > 1
    order, group = order[often], group[often]
    if not len(order):
        return
    # The runs stand in document order, and a run's place tells its document.
    places = list(firsts.values())
    document = np.cumsum([0, *(a[:2] != b[:2] for a, b in zip(places, places[1:]))])
    run = owner[order]
    start = np.array([p[2] for p in places])[run] + order - begins[run]
    by = np.lexsort((start, document[run], group))
    run, start, group, document = run[by], start[by], group[by], document[run][by]
    new_group = np.diff(group, prepend=-1) != 0
    leader = np.maximum.accumulate(np.where(new_group, np.arange(len(group)), 0))
    later = (document != document[leader]) | (start != start[leader])
    by = np.lexsort((start[later], document[later]))
    run, start, document = run[later][by], start[later][by], document[later][by]
    for part in np.split(np.arange(len(run)), np.flatnonzero(np.diff(document)) + 1):
        if len(part):
            for a, b in spans(start[part], length):
                yield *places[run[part[0]]][:2], a, b


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """doc_id, version, start, end of bytes covered by a string of ``length`` bytes that also starts earlier.

    ``docs`` has doc_id, version and text; spans may touch or overlap.
    """
    key = "doc_id bigint, version bigint, "

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, value in zip(*(c.to_pylist() for c in batch.columns)):
                found = anchored_runs((value or "").encode("utf-8", "surrogatepass"), length)
                n = len(found[0])
                if n:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, doc)), pa.array(np.full(n, version)), pa.array(found[0].view(np.int64)),
                         pa.array(found[1]), pa.array(found[2])], names=["doc_id", "version", "anchor", "first", "last"])

    anchors = docs.select("doc_id", "version", "text").mapInArrow(runs, key + "anchor bigint, first bigint, last bigint")
    anchors = text.saved(anchors, "repeats")
    often = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = (anchors.join(often, "anchor").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs' texts; of equal ones in this task only the earliest, the others are repeats."""
        import hashlib

        seen: dict[bytes, tuple] = {}
        for batch in batches:
            rows = []
            for doc, version, value, found in zip(*(c.to_pylist() for c in batch.columns)):
                data = value.encode("utf-8", "surrogatepass")
                for run in sorted(found, key=lambda r: r["first"]):
                    start, end = run["first"], run["last"] + length
                    digest = hashlib.blake2b(data[start:end], digest_size=16).digest()
                    known = seen.setdefault(digest, (doc, version, start)) != (doc, version, start)
                    rows.append((doc, version, start, end, run["anchor"], None if known else data[start:end]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.binary() if k == 5 else pa.int64()) for k in range(6)],
                names=["doc_id", "version", "start", "end", "anchor", "run"])

    pieces = text.saved(
        docs.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "runs")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(cut, key + "start bigint, end bigint, anchor bigint, run binary"), "repeats")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(runs: list[tuple]) -> pa.RecordBatch:
            rows = list(later_windows(runs, length))
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                              names=["doc_id", "version", "start", "end"])

        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *run in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and size > GATHERED_BYTES:
                    yield found(held)
                    held, size = [], 0
                held.append(tuple(run))
                size, last = size + len(run[3]), anchor
        if held:
            yield found(held)

    compared = (pieces.where("run is not null").select("anchor", "doc_id", "version", "start", "run")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare, key + "start bigint, end bigint"))
    return pieces.where("run is null").select("doc_id", "version", "start", "end").union(compared)


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every row of ``docs`` (doc_id, text).

    A byte goes when a string of ``length`` bytes over it also starts earlier, in a document
    with a smaller doc_id or before in the same one. A null text counts as empty. Rows with
    equal doc_id and text count as one occurrence, so they do not remove each other; a null
    doc_id comes first. Other columns are ignored.
    """
    least = -(2**63)
    rows = docs.select(F.coalesce("doc_id", F.lit(least)).alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    found = repeated_spans(rows, length).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value, removed in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, count, at = (value or "").encode("utf-8", "surrogatepass"), [], 0, -1
                for start, end in sorted((s["start"], s["end"]) for s in removed or ()):
                    if start > at:
                        kept.append(data[max(at, 0) : start])
                        count += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[max(at, 0) :]])
                rows.append((None if doc == least else doc, len(data), len(data) - len(kept), count, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.binary() if k == 4 else pa.int64()) for k in range(5)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(found, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that appeared earlier."""
    kept = remove_repeats(text.documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
