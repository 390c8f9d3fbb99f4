"""Language identification on made-up texts: held-out accuracy, fused evidence and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from friendgraph.llm import language
from friendgraph.llm.language import fit_languages, host_of, identify_language, markup_language, visible_text

SYLLABLES = {"en": ["th", "ing", "er", "and", "wh", "ou"], "de": ["sch", "ung", "ein", "ü", "cht", "en"], "fr": ["eau", "é", "ou", "les", "è", "qu"]}


def made_up(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def test_fused_evidence(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        language = rng.choice(list(SYLLABLES))
        declared = language if rng.random() < 0.9 else "en-US"
        rows.append((i, made_up(rng, language, rng.randrange(2, 60)), declared, f"{language}.example.{language}", language))
    odd = [(1000, None, "en", "h", "und"), (1001, "", None, None, "und"), (1002, "123 --- !!!", "de", "h", "und"), (1003, "漢字漢字" * 30, None, None, None), (1004, "en", "de", "de.example.de", "de")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, host string, language string").withColumn("prior", F.lit("x")).withColumn("e", F.lit(1))
    model = fit_languages(df.where("doc_id < 400"), F.col("text"), F.col("lang"))
    assert model.languages == ["de", "en", "fr", "und"]
    truth = {r[0]: r[4] for r in rows + odd}
    got = {r["doc_id"]: r for r in identify_language(df, model, F.col("text"), F.col("lang"), F.col("host")).collect()}
    assert set(got) == set(truth) and set(got[0].asDict()) == {"doc_id", "text", "lang", "host", "prior", "e", "language", "confidence"}
    assert sum(got[i]["language"] == truth[i] for i in range(400, 900)) >= 495
    assert all(got[i]["language"] == truth[i] for i in (1000, 1001, 1002, 1004))
    assert all(0 < r["confidence"] <= 1.000001 for r in got.values())
    assert identify_language(df.limit(0), model, F.col("text")).count() == 0


def test_rare_languages_are_known(spark):
    rng = random.Random(8)
    # Made-up texts: Greek and Chinese letters in one of 400 documents each.
    greek, chinese = ["\u03ba\u03b1\u03b9", "\u03c4\u03bf", "\u03c3\u03b7", "\u03bc\u03b5"], [chr(0x4E00 + 7 * i) for i in range(300)]
    rare = {0: ("el", lambda: " ".join("".join(rng.choices(greek, k=3)) for _ in range(30))), 1: ("zh", lambda: "".join(rng.choices(chinese, [1 / (i + 1) for i in range(300)], k=120)))}
    rows = []
    for i in range(6000):
        language, text = rare.get(i % 400, ("en", lambda: made_up(rng, "en", 20)))
        rows.append((i, text(), language))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df, F.col("text"), F.col("lang"), language_rows=500)
    assert model.languages == ["el", "en", "zh", "und"]
    got = identify_language(df, model, F.col("text"), F.col("lang"))
    assert got.where("language <> lang").count() == 0


def test_a_long_text_is_weighed_in_stretches(spark, monkeypatch):
    rng = random.Random(9)
    df = spark.createDataFrame([(made_up(rng, x, 30), x) for x in SYLLABLES for _ in range(12)], "text string, lang string")
    model, text = fit_languages(df, F.col("text"), F.col("lang")), made_up(rng, "de", 500)
    whole = model.evidence(text, None, 0.9)
    monkeypatch.setattr(language, "STRETCH", 7)
    assert abs(model.evidence(text, None, 0.9) - whole).max() < 1e-6


def test_page_parts(spark):
    page = '<!DOCTYPE html><HTML class="a" lang="de-AT"><script>var t="<p>";</script><!-- x --><p>a<b>b</b></p>'
    df = spark.createDataFrame([(page, "https://me@Host.example:8080/x"), ("<p>", "no address"), (None, None)], "html string, url string")
    got = df.select(visible_text("html"), markup_language("html"), host_of("url")).collect()
    assert (got[0][0].split(), *got[0][1:]) == (["a", "b"], "de-AT", "Host.example")
    assert tuple(got[1][1:]) == (None, None) and tuple(got[2]) == (None, None, None)
