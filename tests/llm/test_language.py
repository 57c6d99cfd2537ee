from haze.llm.language import fit, label_spans

LINES = {"en": "the house stands near the river and people walk through the old town every morning",
         "de": "das haus steht nahe am fluss und die leute gehen jeden morgen durch die alte stadt",
         "el": "το σπίτι βρίσκεται κοντά στο ποτάμι και οι άνθρωποι περπατούν στην πόλη"}


def test_spans_of_mixed_text_and_odd_rows(spark):
    rows = [(i, line + " " + line, lang) for i, (lang, line) in enumerate(LINES.items())]
    rows += [(10, None, "en"), (11, "1 2 --", "en"), (12, "the people", None)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("de", "el", "en")
    mixed = f"{LINES['en']} {LINES['el']} {LINES['en']} {LINES['en']}"
    texts = [(1, LINES["de"].upper() + "!", "en"), (2, mixed, "de"), (3, None, "en"), (4, "12 ?", "en"), (5, "", "en"), (6, "漢字", "en")]
    got = {r["doc_id"]: r for r in label_spans(spark.createDataFrame(texts, "doc_id long, text string, lang string"), model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 5)] == ["de", "en", "und", "und", "und"]
    assert got[6]["lang_pred"] in model.languages
    assert [s["lang"] for s in got[2]["spans"]] == ["en", "el", "en"]
    assert got[2]["spans"][1]["first"] == len(LINES["en"].split())
    assert 0.6 < got[2]["score"] < 1 == got[1]["score"] and got[3]["score"] == 0
