"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from yardline.llm.lexical_search import benchmark_matches, search_documents, text_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def slow_search(docs, items, k=10):
    counts = [(i, Counter(slow_terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holders.items()}
    found = []
    for item, text in items:
        scores = []
        for text_of, (doc, c) in zip((t for _, t in docs), counts, strict=True):
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in slow_terms(text) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc, text_of))
        found += [(item, rank, doc, -far) for rank, (far, doc, _) in enumerate(sorted(set(scores))[:k], 1)]
    return sorted(found, key=str)


def rows(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_terms():
    for text in ["One two_three 4x", "ÀÉ É x\u0085y 漢字。a", "a\x00b\x7fc{d}", "", None]:
        assert [t.decode() for t in text_terms(text and text.encode())] == slow_terms(text)


def test_search_matches_the_plain_version(spark, documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(words[min(399, int(rng.paretovariate(0.5)) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(1500)] + [(5000 + i, "same words here, W7") for i in range(30)]
    items = [(i, text(12)) for i in range(25)] + [(90, "same w7 w7"), (91, "unknown"), (92, ""), (93, None)]
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert rows(search_documents(documents(*docs), queries, block_docs=100)) == slow_search(docs, items)


def test_odd_rows(spark, odd_documents):
    items = [(1, "same text twice"), (1, "same text twice"), (None, "alone WORD"), (2, "ünï x")]
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("term", F.lit(1))
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    clashing = odd_documents.withColumn("term", F.lit(1)).withColumn("version", F.lit("x"))
    assert rows(search_documents(clashing, queries)) == slow_search(docs, sorted(set(items), key=str))
    assert search_documents(odd_documents.limit(0), queries).count() == search_documents(odd_documents, queries.limit(0)).count() == 0


def test_benchmark_items(spark, small_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = benchmark_matches(spark, small_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == slow_search(docs, items)
