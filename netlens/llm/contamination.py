"""Documents that contain benchmark passages, verbatim or reworded.

Passages are compared in a latent space of word use. Randomised singular value
decompositions of TF-IDF passages give each word a short vector, and a passage is the
sum of its words'. The space has the main directions of the documents, in which words
of one subject lie close together, and the main directions of what these leave out of
the benchmark, so that its items keep their own words apart. Overlapping passages of
every document are compared with every item. For those that come close, the longest
common subsequence of words decides, in doubt together with the item's closing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text

FEATURES = 1 << 14
#: Directions of the latent space that describe the documents, and those that describe the benchmark.
CORPUS_RANK, BENCHMARK_RANK = 64, 192
#: Signs of a document's random vector, and word features whose sums travel together.
SKETCH, BLOCK = 128, 1024
#: Passages start every STEP words and have SPAN steps, or SHORT_SPAN for items of at most one step.
STEP, SPAN, SHORT_SPAN = 10, 4, 2
#: Words of a document whose vectors are held at a time.
WORDS_HELD = 8_000
#: Texts of about so many bytes are hashed and compared together.
BYTES_HELD = 1 << 16
CLOSE = 0.5
#: The like for the documents' directions alone, against the whole lengths: it finds other words of the same subject.
CLOSE_SUBJECT = 0.15
COMMON = 0.6
#: From this common subsequence on, an item counts as found without its closing words.
CERTAIN = 0.65
ANSWER_WORDS = 5
ANSWER_COMMON = 0.4
#: Benchmark items that share a latent space and are compared in one pass over the documents.
ITEMS = 2_000

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


class Words:
    """Hashes of a text's words, without signs and the case of A-Z."""

    def __init__(self):
        self.hasher = text.WordHasher()

    def __call__(self, value: str | None) -> np.ndarray:
        return self.hasher((value or "").encode("utf-8", "surrogatepass").translate(_PLAIN))[0]

    def blocks(self, values: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Texts in a row, hashed together: the first one's number, all words, and the bounds of each text's words."""
        first = 0
        encoded = ((value or "").encode("utf-8", "surrogatepass") for value in values)
        for held in text.chunks(encoded, len, BYTES_HELD):
            words, starts = self.hasher(b" ".join(held).translate(_PLAIN))
            ends = np.cumsum([len(value) + 1 for value in held])
            yield first, words, np.concatenate([[0], np.searchsorted(starts, ends)])
            first += len(held)


def features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % FEATURES


def step_sums(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The sum of the words' vectors for every STEP words, the last of which may be fewer."""
    found, whole = np.take(vectors, features(words), axis=0), len(words) // STEP * STEP
    steps = found[:whole].reshape(-1, STEP, found.shape[1]).sum(axis=1)
    return steps if whole == len(words) else np.concatenate([steps, found[whole:].sum(axis=0, keepdims=True)])


def joined(steps: np.ndarray, span: int) -> np.ndarray:
    """The sums of every ``span`` steps in a row, or of all if there are fewer."""
    count = max(1, len(steps) - span + 1)
    return sum(steps[k : k + count] for k in range(min(span, len(steps))))


def pieces(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts between ``bounds`` in pieces that overlap by a passage, many at a time.

    For each piece its text's number, its first word's place and its number of steps. Then the
    features of all pieces, a row for each step; FEATURES fills up steps, and pieces shorter than a passage.
    """
    parts = -(-np.diff(bounds) // WORDS_HELD)
    of_text = np.repeat(np.arange(len(parts)), parts)
    first = bounds[of_text] + (np.arange(len(of_text)) - np.repeat(np.cumsum(parts) - parts, parts)) * WORDS_HELD
    lengths = np.minimum(first + WORDS_HELD + STEP * (SPAN - 1), bounds[of_text + 1]) - first
    turn = np.cumsum(lengths) // (2 * WORDS_HELD)
    for held in np.split(np.arange(len(first)), np.flatnonzero(np.diff(turn)) + 1):
        own, steps = lengths[held], -(-lengths[held] // STEP)
        rows = np.maximum(steps, SPAN)
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        laid = np.full(rows.sum() * STEP, FEATURES)
        laid[np.repeat((np.cumsum(rows) - rows) * STEP, own) + within] = features(words[np.repeat(first[held], own) + within])
        if len(held):
            yield of_text[held], first[held], steps, laid.reshape(-1, STEP)


def item_parts(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Parts of about one size, none longer than a passage, with the places where they start."""
    parts = np.array_split(words, -(-len(words) // (STEP * SPAN)))
    return list(zip(np.cumsum([0, *map(len, parts[:-1])]).tolist(), parts))


def random_basis(rank: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((FEATURES, rank), np.float32)


def orthonormal(matrix: np.ndarray, by_size: bool = False) -> np.ndarray:
    """Columns at right angles for a matrix with a row for each word feature, as from its QR decomposition.

    With ``by_size`` they are its left singular vectors. Blocks of rows are decomposed one at a
    time in double precision, so that this takes little more memory than the result.
    """
    blocks = np.split(matrix, FEATURES // BLOCK)
    turns, r = np.linalg.qr(np.concatenate([np.linalg.qr(rows.astype(np.float64), mode="r") for rows in blocks]))
    if by_size:
        turns = turns @ np.linalg.svd(r)[0]
    found = np.empty_like(matrix)
    for rows, turn, out in zip(blocks, np.split(turns, len(blocks)), np.split(found, len(blocks))):
        out[:] = np.linalg.qr(rows.astype(np.float64))[0] @ turn
    return found


def spread(texts: DataFrame, weights: np.ndarray, rank: int, basis: np.ndarray | None = None) -> np.ndarray:
    """``basis`` multiplied by the TF-IDF passages of all texts, each of length 1, and by their transpose.

    Without ``basis``, each task draws the same random one. A task sends one matrix of
    that size, however many texts it reads.
    """
    sent = None if basis is None else basis.astype(np.float16)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Words(), np.zeros((FEATURES, rank), np.float32)
        start_basis = random_basis(rank) if sent is None else sent.astype(np.float32)
        weighted = np.column_stack([weights[:, None] * start_basis, weights**2])
        for batch in batches:
            for value in batch.column(0):
                all_words = words(value.as_py())
                for start in range(0, len(all_words), WORDS_HELD):
                    w = all_words[start : start + WORDS_HELD]
                    rows = joined(step_sums(w, weighted), SPAN)
                    rows = rows[:, :-1] / rows[:, -1:]
                    # A word belongs to the passages that start in its step or just before.
                    reach = np.concatenate([np.zeros((1, rows.shape[1]), np.float32), np.cumsum(rows, axis=0)])
                    step = np.arange(len(w)) // STEP
                    until, since = np.minimum(step + 1, len(rows)), np.clip(step - SPAN + 1, 0, len(rows) - 1)
                    np.add.at(total, features(w), reach[until] - reach[since])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    total = np.zeros((FEATURES, rank), np.float32)
    for row in texts.select("text").mapInArrow(multiply, "part binary").toLocalIterator(prefetchPartitions=True):
        total += np.frombuffer(row.part, np.float32).reshape(total.shape)
    return weights[:, None] * total


def main_directions(texts: DataFrame, weights: np.ndarray, rank: int, known: np.ndarray | None = None) -> np.ndarray:
    """A randomised SVD of the texts' TF-IDF passages: their main directions, at right angles to the ``known`` ones."""
    basis = None
    for _ in range(2):
        basis = spread(texts, weights, rank, basis)
        if known is not None:
            basis -= known @ (known.T @ basis)
        basis = orthonormal(basis)
    return basis


def word_vectors(sketch: np.ndarray, weights: np.ndarray, corpus: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word features' vectors in the space of both bases with their squared weights, and each direction's scale.

    Directions in which most documents differ count less, by the root of that difference.
    """
    squares = np.concatenate([np.square(basis.T @ sketch).sum(axis=1) for basis in (corpus, own)])
    scale = ((squares / max(squares.max(), 1e-9) + 0.1) ** -0.25).astype(np.float32)
    vectors = np.empty((FEATURES, len(scale) + 1), np.float16)
    for since, basis in ((0, corpus), (corpus.shape[1], own)):
        for k in range(basis.shape[1]):
            vectors[:, since + k] = weights * (basis[:, k] * scale[since + k])
    vectors[:, -1] = weights**2
    return vectors, scale


def subspaces(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of word vectors as places in the whole space, their lengths there, and places by subject."""
    whole = rows[:, :-1]
    lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", whole, whole)), 1e-9)
    return whole, lengths, rows[:, :CORPUS_RANK] / np.sqrt(rows[:, -1:])


def word_places(item: np.ndarray) -> dict[int, int]:
    """The places of each word in the item, as bits of an integer."""
    places: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << k
    return places


def common_subsequence(places: dict[int, int], length: int, passage: np.ndarray) -> int:
    """Length of the longest common subsequence of a passage and an item of that length with its words at ``places``."""
    full = (1 << length) - 1
    row = full
    for held in filter(None, map(places.get, passage.tolist())):
        met = row & held
        row = (row + met | row - met) & full
    return length - row.bit_count()


def word_uses(docs: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of texts, for each word feature the number of texts that have it, and in which ones, as a sketch.

    Every text has a random vector of signs, and a word feature's row in the sketch is the sum over
    its texts. Up to a factor, the sketch multiplied by its transpose so tells how often words share
    a text. Tasks send sums over their texts, which are added up for each block of features.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, total, n = Words(), np.zeros(FEATURES, np.int64), np.zeros((FEATURES, SKETCH), np.float32), 0
        for batch in batches:
            docs, values = (c.to_pylist() for c in batch.columns)
            n += len(docs)
            for first, w, bounds in words.blocks(values):
                own = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                if not len(w):
                    continue
                # Every word feature of every text once, text by text.
                keys = np.sort(own * FEATURES + features(w))
                own, found = np.divmod(keys[np.flatnonzero(np.diff(keys, prepend=-1))], FEATURES)
                counts += np.bincount(found, minlength=FEATURES)
                ids = np.array([(doc or 0) % 2**64 for doc in docs[first : first + len(bounds) - 1]], np.uint64)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w)])[bounds]
                seeds = np.diff(sums)[:, None] + text.mix(np.arange(SKETCH // 64, dtype=np.uint64) + ids[:, None])
                signs = np.unpackbits(text.mix(seeds).view(np.uint8), axis=1).astype(np.float32) * 2 - 1
                ends = np.searchsorted(own, np.arange(len(bounds)))
                for k in np.unique(own).tolist():
                    total[found[ends[k] : ends[k + 1]]] += signs[k] / np.float32((ends[k + 1] - ends[k]) ** 0.5)
        rows = [(-1, n, None, None, None)]
        for block in range(0, FEATURES, BLOCK):
            found = block + np.flatnonzero(counts[block : block + BLOCK])
            if len(found):
                # Means are at most 1, so that half the precision holds them.
                means = (total[found] / counts[found, None]).astype(np.float16)
                rows.append((block, 0, found.tobytes(), counts[found].tobytes(), means.tobytes()))
        yield batch_of(rows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, {}
        for batch in batches:
            for block, own, found, counts, means in zip(*(c.to_pylist() for c in batch.columns)):
                n += own
                if found is not None:
                    at, counts = np.frombuffer(found, np.int64) - block, np.frombuffer(counts, np.int64)
                    total = sums.setdefault(block, (np.zeros(BLOCK, np.int64), np.zeros((BLOCK, SKETCH), np.float32)))
                    total[0][at] += counts
                    total[1][at] += np.frombuffer(means, np.float16).reshape(-1, SKETCH) * counts[:, None].astype(np.float32)
        yield batch_of([(-1, n, None, None, None)] + [
            (block, 0, None, counts.tobytes(), total.tobytes()) for block, (counts, total) in sums.items()])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["block", "n", "found", "counts", "sums"])

    schema = "block int, n bigint, found binary, counts binary, sums binary"
    n, frequencies, sketch = 0, np.zeros(FEATURES, np.int64), np.zeros((FEATURES, SKETCH), np.float32)
    for row in docs.select("doc_id", "text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        n += row.n
        if row.counts is not None:
            frequencies[row.block : row.block + BLOCK] = np.frombuffer(row.counts, np.int64)
            sketch[row.block : row.block + BLOCK] = np.frombuffer(row.sums, np.float32).reshape(-1, SKETCH)
    return n, frequencies, sketch


def find_contamination(docs: DataFrame, benchmark: DataFrame, close: float = CLOSE, common: float = COMMON) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, cosine, common, answer.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    ``common`` is the share of the item's words in the longest common subsequence with the
    document's passage, ``answer`` the share of its last words that the passage has. Null and
    empty texts on either side match nothing. Rows that repeat a doc_id give one row for each item.

    A passage is close to an item when their cosine in the latent space, or the share of the
    item that the passage holds there, is at least ``close``, or when both are of one subject.
    Word counts and the latent space cover all documents.
    """
    n, frequencies, sketch = word_uses(docs)
    # A word that no document has cannot be found, so it hardly adds to an item's length.
    weights = (np.where(frequencies > 0, np.log((n + 1) / (frequencies + 1)), 0) + 0.1).astype(np.float32)
    sketch *= weights[:, None]
    corpus = orthonormal(sketch, by_size=True)[:, :CORPUS_RANK]

    benchmark = benchmark.select("item_id", "text")
    blocks = -(-benchmark.count() // ITEMS) or 1
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        own = main_directions(part, weights, BENCHMARK_RANK, corpus)
        matches = _matches(docs, part.collect(), *word_vectors(sketch, weights, corpus, own), close, common)
        found = matches if found is None else found.union(matches)
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("cosine", "common", "answer")))


def _matches(docs: DataFrame, items: list, sent: np.ndarray, scale: np.ndarray, close: float, common: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last vector stands for no word.
        words, vectors = Words(), np.concatenate([sent, np.zeros((1, sent.shape[1]), np.float16)]).astype(np.float32)
        given = [(i, w, word_places(w)) for i, value in items if len(w := words(value))]
        known = [(k, *part) for k, (_, w, _) in enumerate(given) for part in item_parts(w)]
        groups = []
        for span, group in ((SHORT_SPAN, [k for k in known if len(k[-1]) <= STEP]), (SPAN, [k for k in known if len(k[-1]) > STEP])):
            if group:
                whole, lengths, subject = subspaces(np.stack([vectors[features(part)].sum(axis=0) for *_, part in group]))
                groups.append((span, np.array([k[:2] for k in group]), (whole / lengths[:, None]).T.copy(), lengths,
                               (subject / scale[:CORPUS_RANK] ** 2).T.copy()))
        vocabulary = np.unique(np.concatenate([w for _, w, _ in given] or [np.zeros(1, np.uint64)]))
        held_by = [np.searchsorted(vocabulary, np.unique(w)) for _, w, _ in given]

        def near(w: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
            """Close passages of the texts between ``bounds``: their text's and item's numbers, where the item would start, and cosine."""
            for of_text, first, lengths_in_steps, laid in pieces(w, bounds):
                steps = np.take(vectors, laid, axis=0).sum(axis=1)
                piece = np.repeat(np.arange(len(first)), np.maximum(lengths_in_steps, SPAN))
                step = np.arange(len(laid)) - np.searchsorted(piece, piece)
                for span, group, directions, lengths, subjects in groups:
                    begins = np.flatnonzero(step < np.maximum(1, lengths_in_steps - span + 1)[piece])
                    whole, size, subject = subspaces(sum(steps[k : len(steps) - span + 1 + k] for k in range(span))[begins])
                    product = whole @ directions
                    alike = product >= close * size[:, None]
                    alike |= product >= close * lengths
                    alike |= subject @ subjects >= CLOSE_SUBJECT
                    at, k = np.nonzero(alike)
                    own = piece[begins[at]]
                    yield of_text[own], group[k, 0], first[own] + step[begins[at]] * STEP - group[k, 1], product[at, k] / size[at]

        for batch in batches:
            rows, (docs, values) = [], (c.to_pylist() for c in batch.columns)
            for head, w, bounds in words.blocks(values):
                place = np.minimum(np.searchsorted(vocabulary, w), len(vocabulary) - 1)
                place[vocabulary[place] != w] = len(vocabulary)
                for of_text, item, start, cosine in near(w, bounds):
                    order = np.argsort(item, kind="stable")
                    for of_item in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else []:
                        number = item[of_item[0]]
                        name, own, places = given[number]
                        since = np.maximum(bounds[of_text[of_item]], start[of_item] - STEP)
                        until = np.minimum(start[of_item] + STEP * SPAN + len(own), bounds[of_text[of_item] + 1])
                        # A common subsequence has no more words than the passage shares with the item.
                        has = np.zeros(len(vocabulary) + 1, bool)
                        has[held_by[number]] = True
                        shared = np.flatnonzero(has[place])
                        shares = np.searchsorted(shared, until) - np.searchsorted(shared, since)
                        likely = np.flatnonzero(shares >= common * len(own)).tolist()
                        # Overlapping passages can only have what all of them have together.
                        reach: dict[int, tuple[int, int]] = {}
                        for k in likely:
                            a, b = reach.get(t := of_text[of_item[k]], (since[k], until[k]))
                            reach[t] = min(a, since[k]), max(b, until[k])
                        together = {t: common_subsequence(places, len(own), w[a:b]) for t, (a, b) in reach.items()}
                        for k in likely:
                            if together[of_text[of_item[k]]] < common * len(own):
                                continue
                            passage = w[since[k] : until[k]]
                            share = common_subsequence(places, len(own), passage) / len(own)
                            if share >= common:
                                answer = float(np.isin(own[-ANSWER_WORDS:], passage).mean())
                                if share >= CERTAIN or answer >= ANSWER_COMMON:
                                    rows.append((docs[head + of_text[of_item[k]]], name,
                                                 min(1.0, max(0.0, float(cosine[of_item[k]]))), share, answer))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64() if k < 2 else pa.float64()) for k in range(5)],
                names=["doc_id", "item_id", "cosine", "common", "answer"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, item_id bigint, cosine double, common double, answer double")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return find_contamination(text.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
