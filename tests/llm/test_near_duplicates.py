"""SimHash groups against brute force over all pairs, and connected components."""

import random

import numpy as np
import pytest
import xxhash

from yardline.llm.components import connected_components, join_hubs
from yardline.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups, text_fingerprint


def slow_fingerprint(text, size=3):
    """Bit by bit, as the definition reads."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "Two words", "A b c D", "É é É\x0bx\x1cy z", "a b c " * 40_000])
def test_fingerprint_matches_definition(text):
    assert text_fingerprint(text, 3) == slow_fingerprint(text)


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(3)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(120)] for _ in range(12)]
    rows = []
    for i in range(90):
        words = list(base[i % 12])
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "changed"
        rows.append((1000 - i, " ".join(words)))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(*rows)).collect()}
    prints = {i: text_fingerprint(t, 3) for i, t in rows}
    want = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == want
    assert len(set(got.values())) < len(got)


@pytest.mark.parametrize("row_tiles", [1, 16])
def test_links_reach_every_pair_within_the_radius(spark, row_tiles):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**62), 2**62, 20)
    near = [int(c) ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) for c in np.repeat(centres, 10)]
    values = sorted({*map(int, centres), *near})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2, tile_rows=4, row_tiles=row_tiles)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {v: got.get(v, v) for v in values} == want


def test_long_chain_and_star_are_whole(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 1000 + i) for i in range(300)] + [(7, 7), (3, 2), (9000, 9000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {1000 + i: 500 for i in range(300)}


def test_hub_and_small_keys_join_alike(spark):
    rows = spark.range(6000).selectExpr("if(id < 3000, 0, id) as k", "id as v")  # half of all rows share one key
    keyed = rows.groupBy("k").count().selectExpr("k", "k * 2 as double", "count as size")
    got = join_hubs(rows, keyed, "k")
    assert got.columns == ["k", "v", "double"]
    assert sorted(map(tuple, got.collect())) == [(k, v, 2 * k) for v in range(6000) for k in [0 if v < 3000 else v]]
    assert join_hubs(rows.limit(0), keyed.limit(0), "k").count() == 0


def test_odd_rows(odd_documents):
    groups = near_duplicate_groups(odd_documents).collect()
    assert len(groups) == odd_documents.count()
    empty = [r for r in groups if r.fingerprint == 0]
    assert {r.doc_id for r in empty} == {None, 1, 2, 3} and {r.component_id for r in empty} == {1}
    kept = keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len({r.component for r in groups})
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0
