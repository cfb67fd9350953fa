"""Compare two stars by what their facts say, whatever their keys and row order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.validate import multiset_differences
from yardline.plans import jobs, star
from yardline.plans.schema import STAR
from yardline.sources.tables import read_sources, read_table
from yardline.sources.targets import FolderTarget
from yardline.workspace import materialize, new_folder

#: The values each fact key stands for: (dimension, {its column: the name here}).
MEANINGS = {
    "game_tk": ("dim_game", {"game_id": "game_id"}),
    "offense_tk": ("dim_offense", {"team": "offense_team", "score": "offense_score"}),
    "defense_tk": ("dim_defense", {"team": "defense_team", "score": "defense_score"}),
    "time_tk": ("dim_time", {"quarter": "quarter", "time_under": "time_under"}),
    "position_tk": ("dim_position", {"side_of_field": "side_of_field", "yard_line": "yard_line"}),
    "goal_tk": ("dim_goal", {"yards_to_go": "yards_to_go", "down": "down"}),
}
VALUES = [name for _, columns in MEANINGS.values() for name in columns.values()] + ["yards_gained", "play_type"]


def fact_values(table: Callable[[str], DataFrame]) -> DataFrame:
    """The fact of a star with each key replaced by its member's values; ``table`` gives a table by name."""
    rows = table("fact_plays")
    for key, (dim, columns) in MEANINGS.items():
        members = table(dim).select(F.col(STAR[dim].primary_key).alias(key), *[F.col(c).alias(name) for c, name in columns.items()])
        rows = rows.join(members, key, "left")
    return rows.select(*VALUES)


def compare_stars(first: Callable[[str], DataFrame], second: Callable[[str], DataFrame]) -> DataFrame:
    """The distinct plays that two stars hold a different number of times (expected_rows, actual_rows)."""
    return multiset_differences(materialize(fact_values(first), "star-values"), materialize(fact_values(second), "star-values"), VALUES)


def append_vs_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """What differs between a star grown by appending the play file and one built from all sources."""
    grown = FolderTarget(spark, new_folder(spark, "grown-star"))
    jobs.build_and_write_star(read_sources(spark, folder, with_csv=False), grown)
    jobs.append_batch(grown, read_table(spark, folder, "csv_plays"))
    rebuilt = star.build_star(read_sources(spark, folder))
    return compare_stars(grown.read, rebuilt.df).withColumnsRenamed({"expected_rows": "appended_rows", "actual_rows": "rebuilt_rows"})
