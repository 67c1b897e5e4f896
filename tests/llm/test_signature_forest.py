"""Near-duplicate groups against all pairs; all texts are made up for the tests."""

import random

import pytest

from netlens.llm import near_duplicates, signature_forest
from tests.llm.test_operators import plain_words, prose

SCHEMA = "doc_id bigint, text string, key string, size int"


def shingles(value, k=2):
    w = plain_words(value)
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def plain_groups(rows, percent=80):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((doc, len(s), least.get(root(i)), doc == least.get(root(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def changed(words, n, pick):
    words = list(words)
    for k in pick.sample(range(len(words)), n):
        words[k] = prose(pick.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("seed,words,changes", [(1, 100, 3), (2, 60, 2), (3, 40, 1)])
def test_families_from_one_template_equal_all_pairs(spark, seed, words, changes):
    pick = random.Random(seed)
    template = prose(seed, words).split()
    rows = [(k, changed(template, changes, pick)) for k in range(300)] + [(k, prose(k)) for k in range(300, 330)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in signature_forest.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == plain_groups(rows)


def test_odd_rows(spark):
    long = prose(9, 200_000)
    rows = [(3, "a b c d e f g"), (2, "A b  c d\ne f g"), (1, None), (4, ""), (5, " \t"), (6, "one"), (7, "ONE"), (8, "two"), (8, "one"),
            (8, "one"), (None, "a b c d e f g"), (None, "alone here"), (None, None), (9, long), (10, long + " more")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in signature_forest.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(plain_groups(rows[:11]) + [
        (None, 1, None, True), (None, 0, None, True), *plain_groups(rows[13:])], key=str)
    assert signature_forest.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_families_by_parity_sketches_equal_all_pairs(spark, seed):
    pick = random.Random(seed)
    template = prose(seed, 100).split()
    rows = [(k, changed(template, 3, pick)) for k in range(400)]
    sets = [shingles(t, 5) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == group
