"""The corpus operators against plain versions, over rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from netlens.llm import (contamination, fingerprints, language, licenses, lines, near_duplicates, packing, repeats,
                         text, token_planes, urls)

SCHEMA = "doc_id bigint, text string, version string, spans int, length int"


def prose(seed, words=120, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1)
    some = {1: base, 2: base, 3: base + " and more", 4: prose(2), 5: None, 6: "", 7: " \n", 8: "one two",
            9: prose(3) + "\n" + base[:300], 10: prose(4, 6000), 11: "one  two \n\n x ", 12: "é" * 150 + " ü" * 90,
            13: prose(2).replace(prose(2).split()[60], "changed")}
    return [*some.items(), (1, base), (None, prose(5))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encoded(rows):
    encoder = text.Encoder()
    return [(i, np.array([*(encoder.whole(t) if t else []), 2], "<u4")) for i, t in
            sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]


def test_encoder_equals_the_plain_tokenizer(rows):
    encoder = text.Encoder()
    odd = [" ", "\n", "a\n", "a  b", "a \n b", "x\r y", "a\tb\n\nc", "a  b", "<|endoftext|> a", "it's\n'll 12 3"]
    texts = odd + [t for _, t in rows]
    assert [list(x) for x in encoder(texts)] == [encoder.whole(t) if t else [] for t in texts]


def test_token_planes_round_trip(spark, docs, encoded, tmp_path):
    token_planes.write_token_planes(docs, str(tmp_path / "planes"), chunk_ids=700)
    got = token_planes.read_token_planes(spark, str(tmp_path / "planes")).orderBy("start").collect()
    ends = np.cumsum([len(x) for _, x in encoded])
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in got] == [
        (i, end - len(x), x.tobytes()) for (i, x), end in zip(encoded, ends.tolist())]


def test_token_planes_of_no_documents(spark, empty, tmp_path):
    token_planes.write_token_planes(empty, str(tmp_path / "none"))
    assert token_planes.read_token_planes(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_all_ids_and_fills_sequences(docs, empty, encoded):
    got = packing.pack_documents(docs, 256).toPandas()
    pieces = sorted((r.ids_crc32, r.length) for r in got.itertuples())
    expected = []
    for _, ids in encoded:
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected += [(zlib.crc32(ids[a:b]), b - a) for a, b in zip(cuts, cuts[1:])]
    assert pieces == sorted(expected)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 2
    assert packing.pack_documents(empty).count() == 0


def test_plan_uses_up_the_histogram():
    counts = np.random.default_rng(1).integers(0, 50, 129)
    counts[0] = 0
    used = np.zeros_like(counts)
    for pattern, repeats_ in packing.plan_sequences(counts):
        assert sum(pattern) <= 128
        np.add.at(used, list(pattern), repeats_)
    assert (used == counts).all()


def test_patterns_for_short_lengths_fill_sequences():
    counts = np.zeros(1025, np.int64)
    counts[150:300] = np.random.default_rng(2).integers(500, 1000, 150)
    plan = packing.plan_sequences(counts)
    used = np.zeros_like(counts)
    for pattern, repeats_ in plan:
        np.add.at(used, list(pattern), repeats_)
    assert (used == counts).all()
    total = sum(repeats_ for _, repeats_ in plan)
    assert total <= 1.02 * (counts @ np.arange(1025)) / 1024


def test_language_of_held_out_texts(spark, docs, empty):
    words = {lang: prose(lang, 80, letters).split() for lang, letters in (("x", "abcdef"), ("y", "cdefgh"))}
    texts = [(lang, " ".join(random.Random(k).choices(words[lang], k=30))) for k in range(80) for lang in words]
    schema = "lang string, text string"
    known = language.train_dictionaries(spark.createDataFrame(texts[:120], schema))
    held = spark.createDataFrame(texts[120:], schema)
    assert language.identify_languages(held, known).where("lang <> lang_pred").count() == 0
    got = {r.doc_id: r for r in language.identify_languages(docs, known).collect()}
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (5, 6, 7)] == [("und", 0.0, True)] * 3
    assert language.identify_languages(empty, known).count() == 0
    assert language.train_dictionaries(empty.selectExpr("text", "version lang")) == {}


def plain_words(value):
    upper = {k: k + 32 for k in range(65, 91)}
    return re.findall(r"[^\x20\x09-\x0D]+", (value or "").translate(upper))


def test_near_duplicates_equal_all_pairs(docs, empty, rows):
    sets = {}
    for i, t in rows:
        w = plain_words(t)
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in
           near_duplicates.group_near_duplicates(docs.where("doc_id is not null")).collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_documents_with_a_common_passage_are_not_compared(spark, monkeypatch):
    compared = []

    def counted(pairs, *args):
        compared.append(pairs.count())
        return verified(pairs, *args)

    verified = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", counted)
    passage = prose(1, 70)
    rows = [(k, f"{passage} {prose(100 + k, 50)}") for k in range(200)] + [(200, f"{passage} {prose(100, 50)} more")]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k % 200 for k in range(201)}
    assert sum(compared) == 1


def test_repeats_equal_a_scan_of_all_windows(docs, empty, rows):
    seen, expected = set(), {}
    for i, t in sorted({(i, t or "") for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        expected[i] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_lines_within_one_word_go(spark, docs, empty):
    given = ["a b c d e f g h i", "A b c d e f g h i", "a b X d e f g h i", "b c d e f g h i", "a b c d e f g h i j",
             "q b c d e f g h z", "a b c\n\na b c\n\na b d", None, "", "A  b c"]
    df = spark.createDataFrame(list(enumerate(given)), "doc_id bigint, text string")
    got = [r.text for r in lines.remove_repeated_lines(df).orderBy("doc_id").collect()]
    assert got == [given[0], "", "", "", "", given[5], "a b c\n\n\na b d", None, "", ""]
    assert lines.remove_repeated_lines(docs).columns == docs.columns
    assert lines.remove_repeated_lines(docs).count() == docs.count()
    assert lines.remove_repeated_lines(empty).count() == 0


def test_contamination_is_found_and_clean_texts_are_left(spark, docs, empty):
    item = prose(77, 35)
    words = item.split()
    words[5], words[20] = "other", "words"
    benchmark = spark.createDataFrame([(1, item), (2, prose(78, 30)), (3, None)], "item_id bigint, text string")
    planted = spark.createDataFrame([(50, prose(6) + " " + item + " " + prose(7)), (51, prose(8) + " " + " ".join(words))],
                                    "doc_id bigint, text string")
    found = contamination.find_contamination(docs.select("doc_id", "text").union(planted), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(50, 1), (51, 1)}
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert contamination.find_contamination(planted, benchmark.limit(0)).count() == 0


def test_copies_of_every_item_of_a_large_benchmark_are_found(spark):
    items = [(k, prose(1000 + k, (4, 20, 35, 500)[k % 4])) for k in range(600)]
    copies = [(k, f"{prose(5000 + k, 30)} {item} {prose(9000 + k, 30)}") for k, item in items]
    found = contamination.find_contamination(spark.createDataFrame(copies, "doc_id bigint, text string"),
                                             spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k, _ in items}


def test_items_without_their_closing_words_are_found(spark):
    words = prose(77, 40).split()
    given = [(1, " ".join(words[:34])), (2, " ".join(words[:34]) + " " + prose(79, 40)), (3, " ".join(words[:18]))]
    found = contamination.find_contamination(spark.createDataFrame(given, "doc_id bigint, text string"),
                                             spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_reworded_items_that_share_only_common_words_are_found(spark):
    # Made-up prose: common words, and for each of 20 subjects a set of words that stand for one another.
    rng = random.Random(5)
    common, subjects = prose(1, 30).split(), [prose(100 + k, 30).split() for k in range(20)]
    mixed = lambda own, n: " ".join(rng.choice(own if k % 5 in (1, 3) else common) for k in range(n))
    clean = [(k, mixed(subjects[k % 20], 80)) for k in range(400)]
    items = [(k, mixed(subjects[k][:15], 40)) for k in range(20)]
    reworded = [(1000 + k, " ".join(rng.choice(subjects[k][15:]) if w in subjects[k] else w for w in item.split()))
                for k, item in items]
    docs = clean + reworded

    counts = Counter(w for _, value in docs for w in set(value.split()))
    def cosine(a, b):
        a, b = ({w: n * math.log(len(docs) / counts[w]) for w, n in Counter(x.split()).items() if w in counts} for x in (a, b))
        return sum(v * b.get(w, 0) for w, v in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())
    assert max(cosine(item, other) for (_, item), (_, other) in zip(items, reworded)) < contamination.CLOSE

    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                             spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000 + k, k) for k in range(20)}


def test_contamination_search_compares_many_texts_at_once(spark):
    # Made-up texts in one partition: short and empty ones between some that are longer than a piece.
    items = [(k, prose(30_000 + k, 30 + k)) for k in range(5)]
    given = [(k, " ".join([prose(k, 3 + k % 40), *([items[k % 5][1]] if k % 4 == 0 else []), prose(900 + k, k % 7)]))
             for k in range(400)] + [(401, ""), (402, None)]
    given += [(500 + k, f"{prose(k, 7_950 + 10 * k)} {items[k][1]} {prose(50 + k, 9_000)}") for k in range(5)]
    docs = spark.createDataFrame(given, "doc_id bigint, text string").coalesce(1)
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k % 5) for k in range(0, 400, 4)} | {(500 + k, k) for k in range(5)}

    values, blocks = [t for _, t in given[:400]], []
    for first, words, bounds in contamination.Words().blocks(values):
        blocks.append(len(bounds) - 1)
        for k, value in enumerate(values[first : first + blocks[-1]]):
            assert np.array_equal(words[bounds[k] : bounds[k + 1]], contamination.Words()(value))
    assert sum(blocks) == 400 and len(blocks) < 10


def test_decomposition_by_blocks_equals_that_of_the_whole_matrix():
    matrix = np.random.default_rng(3).standard_normal((contamination.FEATURES, 24), np.float32) * np.arange(1, 25, dtype=np.float32)
    for got, whole in ((contamination.orthonormal(matrix), np.linalg.qr(matrix)[0]),
                       (contamination.orthonormal(matrix, by_size=True), np.linalg.svd(matrix, full_matrices=False)[0])):
        assert np.abs(np.abs(got) - np.abs(whole)).max() < 1e-6
    matrix[:, 5] = matrix[:, 4]
    got = contamination.orthonormal(matrix)
    assert np.abs(got.T @ got - np.eye(24)).max() < 1e-4


def test_every_document_shapes_the_space_of_the_contamination_search(spark):
    # Made-up texts: each of the 40 words stands in 150 texts, always next to the same other one.
    pairs = [(f"left{k}", f"right{k}") for k in range(20)]
    docs = spark.createDataFrame([(k, " ".join(pairs[k % 20])) for k in range(3000)] + [(None, None), (None, "")],
                                 "doc_id bigint, text string").repartition(3)
    n, frequencies, sketch = contamination.word_uses(docs)
    places = [[contamination.features(contamination.Words()(w))[0] for w in pair] for pair in pairs]
    assert n == 3002 and frequencies.sum() == 6000 and all(frequencies[p] == 150 for pair in places for p in pair)
    rows = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
    alike = np.array([[rows[a] @ rows[b] for _, b in places] for a, _ in places])
    assert np.diag(alike).min() > 0.99 and np.abs(alike - np.diag(np.diag(alike))).max() < 0.5


def test_fingerprints_of_edited_and_other_texts(spark, docs, empty, rows):
    got = fingerprints.compare_with_next(docs).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t or "")) for i, t in order)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].fingerprint == by_id[2].fingerprint
    assert by_id[10].near_edited > 0.3 > by_id[10].near_next
    assert fingerprints.compare_with_next(empty).count() == 0


def test_window_entropy():
    data = np.frombuffer(prose(9).encode(), np.uint8)
    shares = [np.unique(data[k : k + 64], return_counts=True)[1] / 64 for k in range(len(data) - 63)]
    assert np.allclose(fingerprints.window_entropy(data), [-(p * np.log2(p)).sum() for p in shares])


def test_licences(spark, docs, empty):
    given = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, "licensed under the Apache license, version 2.0"),
             (3, "The license to talk about licences in a longer line of text"), (4, None), (5, "")]
    df = spark.createDataFrame(given, "doc_id bigint, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(df).collect()} == {(1, "MIT"), (2, "Apache-2.0")}
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_url_rules(spark):
    given = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "http://example.org/en/2", "http://b.com/fr/x",
             "http://b.com/de/x#y", "http://xorg/es/", "no address", None, "ftp://c.org", "http://b.com/de/x#y"]
    df = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    got = urls.judge_urls(df).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None,
                                     None, "com/de/"]
    assert [(got[0].host, got[0].path), (got[7].host, got[7].path)] == [("a.example.org", "/es/1"), ("", "")]
    assert [r.verdict for r in got[:5]] == ["block", "block", "allow", "allow", "block"]
    assert {r.verdict for r in got} == {"allow", "block"}
    assert urls.judge_urls(df.limit(0)).count() == 0
