"""Near-duplicate vectors against brute force over all pairs."""

import numpy as np
import pytest

from yardline.llm.embedding_dedup import MultiIndex, embedding_groups, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_groups(rows, least=0.98):
    """n_links and component of each row, by comparing all pairs."""
    usable = [(i, np.array(v, dtype=float), label) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in usable])
    labels = np.array([label for *_, label in usable])
    near = (unit @ unit.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = np.array([i for i, *_ in usable])
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(near, component, component.max()).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    found = {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component, strict=True)}
    return {i: found.get(i, (0, i)) for i, *_ in rows if i is not None}


def groups(frame):
    return {r.vec_id: (r.n_links, r.component_id) for r in frame.collect() if r.vec_id is not None}


@pytest.fixture(scope="module")
def clustered():
    """Scattered vectors, chains of near ones, exact and scaled copies, in a large and three small labels."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = []
    for i in range(1200):
        v = rng.normal(size=16) if i % 3 == 0 else centres[i % 60] + 0.13 * rng.normal(size=16)
        rows.append((3000 - i, [float(np.float32(x)) for x in v], 0 if i % 2 else i % 4))
    rows += [(5000 + i, rows[1][1], rows[1][2]) for i in range(150)] + [(6000, [2 * x for x in rows[1][1]], rows[1][2])]
    return rows


def test_every_link_is_found(spark, clustered):
    found = near_duplicate_vectors(spark.createDataFrame(clustered, SCHEMA), recall=1.0, cell_rows=20, tile_rows=50)
    assert groups(found) == brute_groups(clustered)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.collect())


def test_target_recall_is_reached(spark, clustered):
    found = groups(near_duplicate_vectors(spark.createDataFrame(clustered, SCHEMA), recall=0.99, cell_rows=20))
    want = brute_groups(clustered)
    assert all(found[i][0] <= n for i, (n, _) in want.items())
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in want.values())


def test_cells_are_visited_from_near_to_far():
    points = np.random.default_rng(0).normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = MultiIndex(points, 6, 0.98)
    few, many = index.visits(points, 0.9), index.visits(points, 1.0)
    assert all(m[: len(f)] == f and len(set(m)) == len(m) for f, m in zip(few, many, strict=True))
    assert sum(map(len, few)) < sum(map(len, many)) < 36 * 500


def test_odd_rows(spark):
    good = [1.0, 2.0, 0.0]
    rows = [(1, good, 1), (2, good, 1), (2, good, 1), (3, good, 2), (4, good, None), (5, None, 1), (6, [], 1), (7, [0.0] * 3, 1),
            (8, [1.0, None, 2.0], 1), (9, [float("nan"), 1.0, 1.0], 1), (10, [float("inf"), 1.0, 1.0], 1), (None, good, 1), (11, [3e37, 6e37, 0.0], 1)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA + ", key int, unit string")
    found = near_duplicate_vectors(table)
    assert found.count() == len(rows)
    assert groups(found) == {1: (3, 1), 2: (3, 1), 11: (3, 1)} | {i: (0, i) for i in range(3, 11)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_embeddings(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    found = embedding_groups(spark, small_dir)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert groups(found) == brute_groups(rows)
