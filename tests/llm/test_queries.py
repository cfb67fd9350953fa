"""The corpus queries over whole small tables against plain versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.test_near_duplicates import brute_components, slow_fingerprint
from yardline.llm.boilerplate import site_lines_dropped
from yardline.llm.line_rules import document_rules
from yardline.llm.mixing import mixed_sources
from yardline.llm.neighbours import nearest_embeddings
from yardline.llm.packing import packed_pieces
from yardline.llm.simhash import simhash_groups
from yardline.llm.tokens import byte_bpe_encoder, tokenizer_folder

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_simhash_groups(spark, small_dir, texts):
    prints = {i: slow_fingerprint(r.text) for i, r in texts.items()}
    components = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {tuple(r) for r in simhash_groups(spark, small_dir).collect()} == {(i, f"{p:016x}", components[i]) for i, p in prints.items()}


def test_nearest_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = nearest_embeddings(spark, small_dir).toPandas().sort_values(["query_id", "rank"])
    assert list(found.columns) == ["query_id", "rank", "vec_id", "score"]
    assert set(found.query_id) == {i for i in ids if i % 20 == 0}
    for query, hits in found.groupby("query_id"):
        products = vectors @ vectors[ids == query][0]
        want = sorted((-p, i) for i, p in zip(ids, products, strict=True) if i != query)[:20]
        assert list(hits["rank"]) == list(range(1, 21)) and list(hits.vec_id) == [i for _, i in want]
        assert np.allclose(hits.score, [-p for p, _ in want])


def test_mixed_sources(spark, small_dir, texts):
    rows = mixed_sources(spark, small_dir).collect()
    sizes = Counter()
    for r in texts.values():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    taken, targets = Counter(), {}
    for r in rows:
        source = texts[r.doc_id].source
        assert r["size"] == len(WORD.findall(texts[r.doc_id].text or "")) and r.source_size == sizes[source]
        assert r.taken == r["size"] * len(r.shards) <= 2 * r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    assert len(rows) == len(texts) and math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 0.02 * t and t <= 2 * sizes[s] + 1e-6 for s, t in targets.items())


def test_site_lines_dropped(spark, small_dir, texts):
    def key(line):
        return line.translate(dict.fromkeys(map(ord, "\t\x0b\f\r"), " ")).lower().strip(" ")

    pages, holders = Counter(r.source for r in texts.values()), defaultdict(Counter)
    for r in texts.values():
        holders[r.source].update({key(line) for line in (r.text or "").split("\n")} - {""})
    for r in site_lines_dropped(spark, small_dir).collect():
        lines, seen = (texts[r.doc_id].text or "").split("\n"), holders[r.source]
        kept = [line for line in lines if not (seen[key(line)] >= 5 and seen[key(line)] > 0.05 * pages[r.source])]
        assert (r.text or "", r.dropped_lines) == ("\n".join(kept), len(lines) - len(kept))


def test_document_rules(spark, small_dir, texts):
    rows = document_rules(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id].text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols, copies = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), symbols, copies, len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_packed_pieces(spark, small_dir, texts):
    encode = byte_bpe_encoder(tokenizer_folder())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_pieces(spark, small_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        lengths = [r.length for r in own]
        assert sum(lengths) == len(encode(texts[i].text or "")) + 1 and all(n == 1024 for n in lengths[1:])
        assert [r.start for r in own] == [sum(lengths[:k]) for k in range(len(own))]
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))] and sum(n for _, n in placed) <= 1024
