"""Language identification on small texts made up here."""

import numpy as np

from relata.llm.language import LanguageFilters, identify_language


def made_up_languages(n: int) -> dict[str, str]:
    """Texts over alphabets of their own, eight letters each."""
    rng = np.random.default_rng(8)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 8 * n)]
    return {f"l{i:03}": " ".join("".join(rng.choice(letters[8 * i : 8 * i + 8], 5)) for _ in range(80)) for i in range(n)}


def test_more_languages_than_bits_of_a_mask(spark):
    texts = made_up_languages(100)
    labelled = spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string")
    got = identify_language(labelled, labelled).collect()
    assert len(got) == 100 and all(r["lang_pred"] == r["lang"] for r in got)


def test_rare_languages_are_learned(spark):
    common, rare = made_up_languages(2).values()
    rows = [(f"{common} {i}", "common") for i in range(3000)] + [(rare, "rare")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    asked = spark.createDataFrame([(rare[:60],), (common[:60],)], "text string")
    assert [r["lang_pred"] for r in identify_language(asked, labelled, 50).collect()] == ["rare", "common"]


def test_masks_have_every_common_trigram():
    texts = made_up_languages(70)
    filters = LanguageFilters(list(texts.values()), list(texts))
    assert all(filters.predict(t)[2] == 1 for t in texts.values())


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat", "en")] * 3 + [(None, "en"), ("x", None)], "text string, lang string")
    rows = [(None, 7), ("", 7), ("\u00bd \u00b2 \u2167 12", 7), ("the cat", 7), ("the cat", 7), ("the cat " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "text string, score int")
    got = identify_language(docs, labelled).collect()
    assert [r["lang_pred"] for r in got] == ["und"] * 3 + ["en"] * 3
    assert [r["score"] for r in got] == [0.0] * 3 + [1.0] * 3
    assert identify_language(docs.limit(0), labelled).count() == 0
    assert {r["lang_pred"] for r in identify_language(docs, labelled.limit(0)).collect()} == {"und"}
