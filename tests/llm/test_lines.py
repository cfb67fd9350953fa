"""Line rules and boilerplate removal against plain Python over the same rows."""

import re
from collections import Counter

from tests.conftest import data_dir
from yardline.llm.boilerplate import drop_boilerplate
from yardline.llm.line_rules import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark, odd_documents, documents):
    given = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    extra = documents((20, "a a a a a"), (21, "a b c a b c x a b"), (22, "x\x0by\fz\rz"), (23, "A\nA\na\n\nA"), (24, "# $ <b>|&%*"))
    docs = given.unionByName(odd_documents).unionByName(extra)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_documents(docs).collect())
    want = Counter((r.doc_id, *plain_counts(r.text)) for r in docs.select("doc_id", "text").collect())
    assert got == want


def test_depleted_documents_are_rejected(documents):
    filler = [(i, " ".join(f"w{i}x{k}" for k in range(80)), "site") for i in range(60)]
    shared = "\n".join(" ".join(f"menu{line}n{k}" for k in range(30)) for line in range(3))
    pages = [(100 + i, f"{shared}\nonly{i} here", "site") for i in range(30)]
    elsewhere = [(200, f"{shared}\nonly once", "other")]
    verdicts = {r.doc_id: r for r in judge_documents(documents(*filler, *pages, *elsewhere)).collect()}
    assert all(verdicts[i].kept for i in range(60)) and verdicts[200].kept
    assert not any(verdicts[100 + i].kept or verdicts[100 + i].base_failed for i in range(30))


def test_boilerplate_is_relative_to_the_site(documents):
    pages = [(i, f"Home | About\nstory {i}\n\n  home | ABOUT  ", "big") for i in range(40)]
    pages += [(100 + i, f"story {i} of a small site\nHome | About", "small") for i in range(3)]
    copies = [(200 + i, "exactly the same page\nagain", "big") for i in range(30)]
    cleaned = {r.doc_id: r for r in drop_boilerplate(documents(*pages, *copies)).collect()}
    assert cleaned[7].text == "story 7\n" and cleaned[7].dropped_lines == 2
    assert cleaned[101].text == "story 1 of a small site\nHome | About"
    assert cleaned[205].text == "exactly the same page\nagain" and cleaned[205].dropped_lines == 0


def test_repeated_notices_count_as_often_as_they_stand(documents):
    notice = "\n".join(" ".join(f"notice{line}n{k}" for k in range(30)) for line in range(3))
    stories = [(i, " ".join(f"w{i}x{k}" for k in range(80))) for i in range(60)]
    docs = documents(*stories, *((100 + i, notice) for i in range(30)))
    cleaned = {r.doc_id: r.dropped_lines for r in drop_boilerplate(docs, merge_copies=False).collect()}
    assert cleaned == {i: 0 for i in range(60)} | {100 + i: 3 for i in range(30)}
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert kept == {i: True for i in range(60)} | {100 + i: False for i in range(30)}


def test_odd_rows_and_clashing_columns(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 as host", "2 as keys", "3 as common", "4 as lines", "5 as dropped_lines")
    cleaned = drop_boilerplate(clashing)
    assert sorted(map(str, (r.text for r in cleaned.collect()))) == sorted(str(r.text) for r in odd_documents.collect())
    assert cleaned.columns == clashing.columns
    assert judge_documents(clashing).count() == odd_documents.count()
    assert drop_boilerplate(odd_documents.limit(0)).count() == judge_documents(odd_documents.limit(0)).count() == 0
