"""Stages of the corpus pipeline on small rows made up here."""

from corpus_pipeline import drop_near_duplicates, drop_repeated_lines, keep_languages, mix

COLUMNS = "doc_id long, text string, source string"


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = "a first text about ships and the sea", "another text on bread and how it rises", "the third is about hills"
    rows = [(1, one, "a"), (1, one, "a"), (2, one, "b"), (None, two, "a"), (None, three, "a"), (None, three, "a"), (4, three, "b"), (1, "same id but other words in here", "a")]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[6], rows[7]], key=str)


def test_texts_stay_where_no_language_is_named(spark):
    rows = [(1, "the dog", None), (2, "собака", None), (3, None, None), (4, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_languages(spark, docs, "").collect()} == {1, 2}


def test_texts_in_other_languages_go(spark):
    rows = [(1, "the dog and the cat", "en"), (2, "the cat and the dog", None), (3, "собака и кошка", None), (4, "½ ²", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_languages(spark, docs, "").collect()} == {1, 2}


def test_stages_leave_other_columns_alone(spark):
    rows = [(i, f"the words of text {i} and some more", "en", "a", 0, i, -i, "x") for i in range(6)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score long, size long, n_removed string"
    docs = spark.createDataFrame(rows, columns)
    for stage in (keep_languages, drop_repeated_lines, mix):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        got = got.collect()
        assert {r["doc_id"] for r in got} == set(range(6))
        assert all((r["score"], r["size"], r["n_removed"]) == (r["doc_id"], -r["doc_id"], "x") for r in got)
