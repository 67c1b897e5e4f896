"""Collocations against a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from netlens.llm import collocations

SCHEMA = "lang string, text string, phrase string, a int"


def plain_collocations(rows, least, top=2000):
    lower = {k: k + 32 for k in range(65, 91)}
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[k : k + m]) for m in range(1, 6) for k in range(len(words) - m + 1))
    found = {}
    for (lang, *w), a in f.items():
        if len(w) > 1 and a >= least:
            cuts = [(1000 * a * n[lang] // (f[lang, *w[:k]] * f[lang, *w[k:]]), k) for k in range(1, len(w))]
            found[lang, *w] = a, *min(cuts)
    out = []
    for (lang, *w), (a, score, k) in found.items():
        held = any(other[0] == lang and len(other) > len(w) + 1 and b >= a
                   and any(list(other[j : j + len(w)]) == w for j in range(1, len(other) - len(w) + 1))
                   for other, (b, *_) in found.items())
        if not held:
            out.append((lang, -score, -a, " ".join(w).encode(), f[lang, *w[:k]], f[lang, *w[k:]], n[lang]))
    rank = Counter()
    for lang, score, a, phrase, left, right, total in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            yield lang, rank[lang], phrase.decode(), -a, left, right, total, -score


def made_up(seed):
    pick = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "york", "city", "état", "ß", "a-b", "x"]
    texts = [(pick.choice(["x", "y", None]), pick.choice([" ", "  ", "\t"]).join(pick.choices(vocabulary, k=pick.randint(0, 40)))
              + pick.choice(["", ".", "\n", "; "]) + "New York city hall. New york, city") for _ in range(300)]
    return texts + [("x", None), (None, None), ("z", ""), ("x", "."), ("x", "a b " * 300_000)]


@pytest.mark.parametrize("seed,least,top", [(1, 100, 2000), (2, 20, 2000), (3, 3, 50)])
def test_collocations_equal_the_plain_count(spark, seed, least, top):
    rows = made_up(seed)
    docs = spark.createDataFrame([(*r, "given", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in collocations.mine_collocations(docs, least, top=top).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, least, top))


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summaries_keep_every_frequent_key():
    pick = np.random.default_rng(1)
    seen = pick.permutation(np.concatenate([np.repeat(np.arange(20), 100), pick.integers(20, 10**6, 50_000)])).astype(np.uint32)
    keys, counts, lowered = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.array_split(seen, 40):
        keys, counts, by = collocations.merge(
            np.concatenate([keys, part]), np.concatenate([counts, np.ones(len(part), np.int64)]), len(seen) // 100 + 1)
        lowered += by
    assert len(keys) <= len(seen) // 100 + 1 and lowered < 100
    assert set(range(20)) <= set(keys[counts + lowered >= 100].tolist())


def test_the_table_of_kept_phrases_is_made_in_one_go(spark):
    texts = spark.createDataFrame([("en", b"one two three")] * 5, "lang string, text binary")
    spark.sparkContext.setJobGroup("kept phrases", "")
    try:
        collocations.kept_phrases(texts, 2, 5)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Not a job for each of the 32 hash partitions, one after the other.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("kept phrases")) < 10
