"""The corpus pipeline on odd documents, stage by stage and as a whole; all texts are made up."""

import random

import pytest

import corpus_pipeline
from yardline.workspace import new_folder


@pytest.fixture(scope="module")
def corpus(spark, documents, odd_documents):
    """Prose in two made-up languages with copies, boilerplate and a foreign text, beside odd rows."""
    rng = random.Random(4)
    words = {"en": "the and river stone walks under green light of morning".split(), "de": "der und Fluss Stein geht unter grünes Licht am Morgen".split()}
    rows = []
    for i in range(100, 400):
        lang = ("en", "de")[i % 2]
        body = " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") for _ in range(80))
        rows.append((i, f"Accept all cookies\n{body}", f"site{i % 3}", lang))
    rows += [(1000 + i, rows[0][1], *rows[0][2:]) for i in range(40)] + [(2000, "Это совершенно другой язык, которого здесь нет. " * 5, "site1", None)]
    folder = new_folder(spark, "t-corpus")
    documents(*rows).unionByName(odd_documents).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {1, 2, 3, 2000} & set(seen["language"]) and set(range(100, 400)) <= set(seen["language"])
    assert not any("cookies" in seen["boilerplate"][i] for i in range(101, 400))
    kept = set(seen["near_duplicates"])
    assert set(range(100, 400)) <= kept and not kept & set(range(1000, 1040))
    assert set(seen["mixing"]) <= kept


def test_the_whole_pipeline(spark, corpus, odd_documents):
    packed = corpus_pipeline.run(spark, corpus).collect()
    assert packed and all(r.n_tokens == len(r.input_ids) <= 1024 and len(r.doc_ids) == len(r.offsets) for r in packed)
    for rows in (odd_documents, odd_documents.limit(0)):
        folder = new_folder(spark, "t-odd-corpus")
        rows.write.parquet(f"{folder}/documents.parquet")
        assert corpus_pipeline.run(spark, folder).columns == ["sequence_id", "n_tokens", "doc_ids", "offsets", "input_ids"]
