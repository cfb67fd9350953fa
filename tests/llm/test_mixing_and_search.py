"""Mixing to target weights and nearest neighbours against brute force."""

from collections import Counter

import numpy as np
import pytest

from yardline.llm.mixing import capped_targets, mix_documents, plan_mix, split_quotas
from yardline.llm.neighbours import VantageTree, nearest_by_product


def test_capped_targets_share_the_excess():
    assert capped_targets([100, 100], [1, 3], 1.5, 2.0) == [100.0, 200.0]
    assert capped_targets([90, 5, 5], [1, 1, 1], 1.5, 2.0) == [130.0, 10.0, 10.0]
    assert capped_targets([], [], 1.5, 2.0) == []


def test_quotas_split_exactly():
    quotas = np.array([1000, 3, 0, 77])
    parts = split_quotas(quotas, 9, seed=1)
    assert parts.shape == (9, 4) and (parts >= 0).all() and (parts.sum(axis=0) == quotas).all()
    assert parts.sum(axis=1).max() - parts.sum(axis=1).min() <= 4


def test_mix_reaches_targets_and_repeats_itself(spark, documents):
    docs = documents(*[(i, "w " * (1 + i * 37 % 50), f"s{i % 10 if i % 10 < 4 else 0}") for i in range(2000)])
    sized, mix = plan_mix(docs, shard_words=5000)
    targets = {r.source: r.target for r in mix.sources.collect()}
    mixed = [(r.doc_id, r.source, len(r.text.split())) for r in mix_documents(docs, shard_words=5000).collect()]
    words = Counter()
    for _, source, size in mixed:
        words[source] += size
    assert all(abs(words[s] - t) <= 0.005 * t for s, t in targets.items())
    assert max(Counter(i for i, _, _ in mixed).values()) <= 2
    assert Counter(i for i, _, _ in mixed) == Counter(r.doc_id for r in mix_documents(docs.repartition(7), shard_words=5000).collect())


def test_odd_documents_mix(odd_documents):
    clashing = odd_documents.selectExpr("*", "1 as shard", "2 as block", "3 as place", "4 as target")
    assert mix_documents(clashing).columns == clashing.columns
    assert mix_documents(clashing).count() > 0
    assert mix_documents(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 100, 3000])
def test_factor_one_is_exact(rows):
    rng = np.random.default_rng(rows)
    points, queries = rng.normal(size=(rows, 5)), rng.normal(size=(40, 5))
    k = min(7, rows)
    distances, _ = VantageTree(points).search(queries, k, relax=1.0)
    want = np.sort(((queries[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :k]
    assert np.allclose(np.sort(distances, axis=1), want)


def test_nearest_match_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(400)]
    good = [(i, v) for i, v in good if any(v)] + [(1000 + i, [3.0, 1.0, 0.0, 0.0, 2.0, 1.0]) for i in range(60)]
    bad = [(2000, None), (2001, [0.0] * 6), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6),
           (2004, [float("inf")] + [0.0] * 5), (2005, []), (None, [1.0] * 6)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_by_product(table, table.where("vec_id % 20 = 0"), k=20, relax=1.0, least_shards=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    vectors = {i: np.array(v) for i, v in good}
    assert set(got) == {i for i in vectors if i % 20 == 0}
    for query, hits in got.items():
        want = sorted((-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query)[:20]
        assert [hits[r] for r in range(1, 21)] == [(i, -far) for far, i in want]


def test_equally_near_vectors_are_ranked_by_id(spark):
    # The first two components decide; all else differs but doesn't count.
    rows = [(i, [3.0, 1.0 + (i % 50 == 0), float(i), float(-i % 17)]) for i in range(900, 0, -1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(-1, [0.7, 0.1, 0.0, 0.0]), (5, [0.0, 3.0, 0.0, 0.0])], table.schema)
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest_by_product(table, asked, relax=1.0, least_shards=2).collect()]
    want = [*range(50, 901, 50), 1, 2, 3, 4, 5, 6]
    assert sorted(got) == [(-1, i + 1, v) for i, v in enumerate(want[:20])] + [(5, i + 1, v) for i, v in enumerate([v for v in want if v != 5][:20])]


def test_relaxed_search_of_a_split_tree_finds_nearly_all():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 64))
    tree = VantageTree(points)
    assert len(tree.root) == 4
    _, found = tree.search(points[:100], 20, relax=0.3)
    nearest = np.argsort(((points[:100, None] - points) ** 2).sum(axis=2), axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, nearest, strict=True)]) >= 0.95


def test_repeated_queries_keep_all_their_neighbours(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 60)], "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(100, [0.0, 1.0]), (100, [0.0, 1.0]), (101, [0.0, 1.0]), (101, [0.0, -1.0])], table.schema)
    got = sorted((r.query_id, r.vec_id) for r in nearest_by_product(table, asked, relax=1.0).collect())
    high, low = range(40, 60), range(1, 21)
    assert got == [(100, i) for i in high] + [(101, i) for i in [*low, *high]]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert nearest_by_product(table, table.where("vec_id = 0")).count() == 2
    assert nearest_by_product(table.limit(0), table).count() == nearest_by_product(table, table.limit(0)).count() == 0
