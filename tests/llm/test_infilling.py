"""Fill-in-the-middle texts against a plain version, and exact round trips."""

import hashlib
import re

from pyspark.sql import functions as F

from yardline.llm.infilling import fill_in_middle, infilled_documents, original_text


def slow_infilling(doc_id, text):
    """Unit by unit, as the definition reads."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text or "", "plain", len(units), None, None
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def check(docs):
    made = fill_in_middle(docs).withColumn("back", original_text(F.col("infilling.output"), F.col("infilling.form")))
    rows = made.collect()
    for r in rows:
        assert tuple(r.infilling) == slow_infilling(r.doc_id, r.text)
        assert r.back == (r.text or "")
    return {r.infilling.form for r in rows}


def test_texts_match_the_plain_version(documents):
    texts = ["Some words, 12 of them?\nAnd a line.", "a", "<", "P>x<S", "has <M> inside", "ünï çødé 漢字 🙂🙂 end", "tail<P", "\n\n"]
    assert check(documents(*[(i, texts[i % len(texts)] * (1 + i % 3)) for i in range(400)])) == {"plain", "psm", "spm"}


def test_odd_rows(odd_documents):
    check(odd_documents)
    check(odd_documents.coalesce(1).withColumn("infilling", F.lit(1)).withColumn("form", F.lit("x")))
    assert fill_in_middle(odd_documents.limit(0)).count() == 0


def test_documents_are_restored(spark, small_dir):
    digests = infilled_documents(spark, small_dir)
    assert digests.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = digests.collect()
    assert len(rows) == len(texts)
    for r in rows:
        output, form, n, prefix, middle = slow_infilling(r.doc_id, texts[r.doc_id])
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id] or "")]
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *sha)
