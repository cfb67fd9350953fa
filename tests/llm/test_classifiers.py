"""Language, toxicity, quality and URL classifiers: held-out accuracy and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yardline.llm.language import document_languages, predict_languages, train_language_model
from yardline.llm.line_quality import LineField, document_quality, score_quality, train_line_field
from yardline.llm.toxicity import ToxicityModel, clause_weight, score_toxicity, toxic_documents, train_toxicity
from yardline.llm.url_filter import host_and_path, judge_urls, matching_rule, page_url_verdicts


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def held_out_accuracy(spark, folder, scored, label, predicted, truth="labels"):
    true = spark.read.parquet(f"{folder}/{truth}.parquet").where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("truth"))
    right = F.avg((F.col("truth") == F.col(predicted)).cast("int"))
    return scored.where("held_out").join(true, "doc_id").groupBy("truth").agg(right.alias("share")).collect()


def test_languages_of_held_out_documents(spark, folder):
    shares = held_out_accuracy(spark, folder, document_languages(spark, folder), "lang", "lang_pred", "documents")
    assert len(shares) == 4 and min(r.share for r in shares) > 0.95


def test_foreign_and_short_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs)
    judged = predict_languages(docs.where(F.col("lang").isNotNull()), model)
    assert judged.where("language.rejected").count() <= 0.002 * judged.count()
    found = model.predict(["Добрый день", "Η γλώσσα είναι ελληνική", "これは日本語の文章です", "½ ² ① 12"])
    assert found["rejected"].all() and list(found["lang_pred"] == "und") == [False, False, False, True]


def test_predictions_run_once(documents, capsys):
    docs = documents((1, "one text"), (2, "ein Text", "site", "de"))
    predict_languages(docs, train_language_model(docs)).where("not language.rejected").select("language.lang_pred").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_toxicity_of_held_out_documents(spark, folder):
    shares = {r.truth: r.share for r in held_out_accuracy(spark, folder, toxic_documents(spark, folder), "toxic", "predicted")}
    assert shares[0] > 0.98 and shares[1] > 0.8


def test_quality_of_held_out_documents(spark, folder):
    shares = {r.truth: r.share for r in held_out_accuracy(spark, folder, document_quality(spark, folder), "quality", "predicted")}
    assert shares[0] > 0.9 and shares[1] > 0.98


def test_marginals_match_all_labelings():
    rng = np.random.default_rng(0)
    field = LineField(rng.normal(size=24), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(n, 24)) for n in (1, 4, 3, 0)]
    found, _ = field.marginals(chains)
    for rows, got in zip(chains, found, strict=True):
        total, good = 0.0, np.zeros(len(rows))
        for code in range(2 ** len(rows)):
            labels = [(code >> i) & 1 for i in range(len(rows))]
            score = sum(rows[i] @ field.weights for i in range(len(rows)) if labels[i])
            weight = np.exp(score + sum(field.transitions[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            total += weight
            good += weight * np.array(labels, dtype=float)
        assert np.allclose(got, good / total)


def test_grammar_weighs_clauses():
    plain = clause_weight(["an", "idiot"], {1: 1.0})
    assert clause_weight(["you", "idiot"], {1: 1.0}) > plain
    assert clause_weight(["not", "an", "idiot"], {2: 1.0}) < plain
    assert clause_weight(["somebody", "said", "idiot"], {2: 1.0}) < plain
    model = ToxicityModel({"idiot": 1.0, "lump*": 1.0})
    assert model.evidence("Lumpish. fine") == model.evidence("idiot") == 1.0
    assert model.evidence("slumpish idiots") == model.evidence(None) == model.evidence("") == 0.0


def test_threats_need_a_target(documents):
    # Made-up insults and threats for the test.
    model = train_toxicity(documents().limit(0), documents().limit(0).withColumn("toxic", F.lit(1)))
    assert model.evidence("You idiots!") > model.evidence("Idiots!") > 0
    assert model.evidence("kill the lights") == model.evidence("the killing of time") == model.evidence("you hurt") == 0.0
    assert model.evidence("I am killing you") > model.evidence("Idiots!")
    assert model.evidence("te voy a matar") > 0 and model.evidence("ich werde dich töten") > 0
    assert model.evidence("I don’t want to kill you") == model.evidence("I don't want to kill you")
    assert model.evidence("I won’t hurt you") < model.evidence("I will hurt you")
    assert model.evidence("he said: nothing. she wrote I will hurt you") < model.evidence("I will hurt you")


def test_odd_rows(odd_documents):
    n = odd_documents.count()
    languages = predict_languages(odd_documents, train_language_model(odd_documents, per_language=5)).select("doc_id", "language.*")
    rows = languages.collect()
    assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}
    labelled = odd_documents.withColumn("toxic", F.col("doc_id") % 2).withColumn("quality", F.col("doc_id") % 2)
    assert score_toxicity(odd_documents, train_toxicity(odd_documents, labelled)).where("score between 0 and 1").count() == n
    assert score_quality(odd_documents, train_line_field(odd_documents, labelled)).where("score between 0 and 1").count() == n
    none = odd_documents.limit(0)
    assert predict_languages(odd_documents, train_language_model(none)).where("language.lang_pred = 'und'").count() == n
    assert score_quality(odd_documents, train_line_field(none, none.withColumn("quality", F.lit(1)))).where("score = 0.5").count() == n


def test_url_parts_and_rules(spark):
    cases = {
        "http://News.Example.ORG/es/a?b#c": ("news.example.org", "/es/a", "example.org/es/"),
        "x://example.com?q=/fr/": ("example.com", "", None),
        "http://example.org/en/1446": ("example.org", "/en/1446", "example.org/en/1"),
        "https://org": ("org", "", None),
        "https://notorg/": ("notorg", "/", None),
        "https://a.com/fr/1#x://y": ("a.com", "/fr/1", "com/fr/"),
        "ÀB://ÀB.com/de/": ("Àb.com", "/de/", "com/de/"),
        "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    host, path = host_and_path("url")
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
    parts = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("host"), path.alias("path"))
    got = {r.url: (r.host, r.path, r.rule) for r in parts.withColumn("rule", matching_rule(rules, "host", "path")["rule"]).collect()}
    assert got == cases


def test_url_classifier(spark, folder):
    learned = page_url_verdicts(spark, folder).where("rule is null")
    unwanted = F.col("host").rlike("casino|adult|bets|pills|spam|ads-")
    shares = {r.unwanted: r.blocked for r in learned.groupBy(unwanted.alias("unwanted")).agg(F.avg((F.col("verdict") == "block").cast("int")).alias("blocked")).collect()}
    assert shares[True] > 0.9 and shares[False] < 0.05
