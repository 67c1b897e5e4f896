"""Shared text helpers: word hashes, tokenizer access and saved intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from netlens.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
BLOCK = 1 << 18


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    This cuts the lineage, and the rows survive the loss of executors.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """64-bit hashes of the words of UTF-8 text.

    Words are runs of bytes other than space and the control characters 9 to
    13; A-Z count as a-z. The text is read in blocks cut at white space, so
    memory is bounded by the longest word.
    """

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.value = rng.integers(1, 2**63, 256, dtype=np.uint64)
        self.value[65:91] = self.value[97:123]
        self.gap = np.zeros(256, bool)
        self.gap[[32, 9, 10, 11, 12, 13]] = True
        self.base = 0x5851F42D4C957F2D
        self.inverse = pow(self.base, -1, 2**64)
        self._grow(BLOCK + 4096)

    def _grow(self, n: int) -> None:
        self.power = np.cumprod(np.full(n, self.base, np.uint64))
        self.back = np.cumprod(np.full(n, self.inverse, np.uint64))

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes and their byte offsets."""
        x, at, hashes, starts = np.frombuffer(data, np.uint8), 0, [], []
        while at < len(x):
            end = min(len(x), at + BLOCK)
            while end < len(x) and not self.gap[x[end]]:
                end += 1
            h, s = self._block(x[at:end])
            hashes.append(h)
            starts.append(s + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return np.concatenate(hashes), np.concatenate(starts)

    def _block(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(x) > len(self.power):
            self._grow(2 * len(x))
        inside = np.zeros(len(x) + 2, np.int8)
        inside[1:-1] = ~self.gap[x]
        edge = np.diff(inside)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        total = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(self.value[x] * self.power[: len(x)], out=total[1:])
        return mix((total[last] - total[first]) * self.back[first]), first


def chunks(rows: Iterable, size, limit: int) -> Iterator[list]:
    """Lists of rows whose sizes add up to about ``limit``; a larger row comes alone."""
    held, total = [], 0
    for row in rows:
        n = size(row)
        if held and total + n > limit:
            yield held
            held, total = [], 0
        held.append(row)
        total += n
    if held:
        yield held


class Encoder:
    """Token ids of texts, by a file of the tokenizers library.

    The byte-level pre-tokenizer always cuts where a space or line feed follows a
    word, so each piece between these has the same ids wherever it stands. The pieces
    not met before are encoded together, and the first ones are remembered. Texts in which one of
    them meets other white space, where this does not hold, are encoded whole.
    Strings of special tokens are ordinary text.
    """

    REMEMBERED = 250_000

    def __init__(self, folder: str | None = None, name: str = TOKENIZER_FILE):
        import re

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        self.tokenizer.encode_special_tokens = True
        self.uneven = re.compile(r"[ \n](?=\s|\Z)")
        self.other = re.compile(r"[^\S \n]")
        self.after_space = np.array([
            self.tokenizer.id_to_token(k).startswith(("Ġ", "Ċ")) for k in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)
        self.used = 0

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, each with the white space before it, by which its first token can be told."""
        joined, plain, rest = self._joined(pieces), pieces, []
        if self.other.search(joined):
            plain = [w for w in pieces if not self.other.search(w)]
            rest = [w for w in pieces if self.other.search(w)]
            joined = self._joined(plain)
        found, lengths = [], []
        if plain:
            ids = np.array(self.whole(joined), np.uint32)
            found.append(ids)
            lengths.append(np.diff(np.flatnonzero(self.after_space[ids]), append=len(ids)))
        for w in rest:
            ids = np.array(self.whole(self._joined([w])), np.uint32)
            found.append(ids)
            lengths.append(np.array([len(ids)]))
        ids, lengths, base = np.concatenate(found), np.concatenate(lengths), len(self.known)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
        if base + len(pieces) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(len(self.ends) + len(pieces), np.int64)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.ends[base + 1 : base + 1 + len(pieces)] = self.used + np.cumsum(lengths)
        self.used += len(ids)
        self.known.update(zip(plain + rest, range(base, base + len(pieces))))

    @staticmethod
    def _joined(pieces: list[str]) -> str:
        """The text of these pieces, in which a line feed takes the place of the space."""
        return "".join(" " + w for w in pieces).replace(" \n", "\n")

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """For each text its ids as unsigned 32-bit integers."""
        out: list = [None] * len(texts)
        even = []
        for k, text in enumerate(texts):
            if not text or self.uneven.search(text):
                out[k] = np.array(self.whole(text), np.uint32) if text else np.zeros(0, np.uint32)
            else:
                even.append(k)
        if not even:
            return out
        # A text's first piece has no space before it, so it is encoded by itself.
        heads, tails, pieces = [], [], []
        for k in even:
            head, *tail = texts[k].replace("\n", " \n").split(" ")
            heads.append(head)
            tails.append(len(tail))
            pieces += tail
        full, used = len(self.known) > self.REMEMBERED, self.used
        new = [w for w in set(pieces) if w not in self.known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        first, last = self.ends[at], self.ends[at + 1]
        length = last - first
        ends = np.cumsum(length)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)]
        ends = np.concatenate([[0], ends])[np.cumsum([0, *tails])]
        if full:
            self.used = used
            for w in new:
                del self.known[w]
        first_ids = self.tokenizer.encode_batch_fast(heads, add_special_tokens=False)
        for j, k in enumerate(even):
            out[k] = np.concatenate([np.array(first_ids[j].ids, np.uint32), ids[ends[j] : ends[j + 1]]])
        return out


def process_encoder(folder: str | None = None) -> Encoder:
    """This process's encoder, with what it remembers from earlier tasks.

    It is kept with the tokenizers library, as a worker process gets new copies of
    this package's functions with each task.
    """
    import tokenizers

    held = vars(tokenizers).setdefault("netlens_encoders", {})
    if folder not in held:
        held[folder] = Encoder(folder)
    return held[folder]
