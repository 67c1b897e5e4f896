"""The stages of the corpus pipeline over rows made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose


def test_only_near_duplicates_go(spark):
    a, b, c, d = (prose(k) for k in range(4))
    given = [(None, a), (None, b), (3, c), (3, d), (3, d), (2, c + " more"), (7, b), (None, None)]
    docs = spark.createDataFrame(given, "doc_id bigint, text string")
    got = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, a), (7, b), (2, c + " more"), (3, d), (None, None)], key=str)


# A language of its own for each label, made up of few letters.
TEXTS = {lang: [prose(100 * k + j, 60, letters) for j in range(12)]
         for k, (lang, letters) in enumerate((("x", "abcdef"), ("y", "ghijkl")))}
SCHEMA = "doc_id bigint, text string, lang string, score double, rejected string, lang_pred string"


@pytest.fixture(scope="module")
def given():
    labelled = [(k, t, lang, 7.0, "mine", "mine") for lang, texts in TEXTS.items() for k, t in enumerate(texts)]
    return labelled + [(None, TEXTS["x"][0] + " more", None, 7.0, None, None), (50, None, None, None, None, None), (51, "½ ² 12", None, 1.0, "", "")]


def test_language_stage_keeps_columns_and_rejects_texts_without_letters(spark, given):
    docs = spark.createDataFrame(given, SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(given[:-2], key=str)
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_lines_stage_works_without_a_length_column(spark):
    line = prose(5, 12)
    docs = spark.createDataFrame([(1, line + "\n" + prose(6, 12)), (2, line), (3, line + "\n" + prose(7, 12))], "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.new_lines(spark, docs, "").collect()}
    assert sorted(kept) == [1, 3] and line in kept[1] and line not in kept[3]


def test_contamination_stage_tells_rows_apart_by_text(spark, tmp_path):
    item = prose(8, 40)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(4, prose(9)), (None, prose(10)), (6, None)]
    rows = [(4, prose(11) + " " + item), (None, item + " " + prose(12)), *clean]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(clean, key=str)


def test_packing_stage_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, prose(1)), (1, prose(2)), (None, None)], "doc_id bigint, text string")
    assert corpus_pipeline.packed(spark, docs, "").count() == 3
    assert corpus_pipeline.packed(spark, docs.limit(0), "").count() == 0
