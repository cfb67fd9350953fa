"""yardline: a Spark-native warehouse toolkit for play-by-play sports data.

It profiles and cleans a raw play feed, splits it repeatably, normalizes flat
plays into related tables, builds a star schema with gap-free surrogate keys
from a database and a file source, checks constraints, reconciles results and
loads them to files or a JDBC database. Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
