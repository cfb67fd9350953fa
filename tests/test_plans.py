"""Physical plans: pruned scans, broadcast lookups, no Python in the hot path."""

import contextlib
import io

from yardline.plans import clean, normalize, star
from yardline.sources.tables import read_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_raw_scan_reads_only_kept_columns(spark, sf_dir):
    plan = _plan(clean.complete_plays(spark, sf_dir))
    assert "play_desc" not in plan and "passer" not in plan and "game_date" not in plan


def test_fact_lookups_are_broadcast_and_pure_jvm(spark, sf_dir):
    s = read_sources(spark, sf_dir)
    dims = star.build_dimensions(s)
    plan = _plan(star.look_up_keys(star.staged_plays(s), dims))
    assert plan.count("BroadcastHashJoin") >= 10
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_conflict_count_aggregates_map_side(spark, sf_dir):
    plan = _plan(normalize.conflicting_games(spark, sf_dir))
    assert "partial_count" in plan or "partial_min" in plan
