"""Reference SQL (DuckDB dialect) for the exact profiles."""

from yardline.plans.clean_sql import _TOKENS
from yardline.plans.schema import DB_TABLES, FLAT_SCHEMA, NORMALIZED, RAW_COLUMNS

_INT = "'-?[0-9]+'"
_DEC = "'-?[0-9]+(\\.[0-9]+)?'"


def _profile_column(pos: int, c: str, source: str) -> str:
    if c == "line_no":
        return (f"SELECT {pos} AS position, 'line_no' AS column_name, 'bigint' AS inferred_type, "
                f"CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS missing, "
                f"CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_values, CAST(count(*) AS BIGINT) AS rows FROM {source}")
    miss = f"({c} IS NULL OR {c} IN ({_TOKENS}))"
    return f"""SELECT {pos}, '{c}',
  CASE WHEN count(*) FILTER (WHERE NOT {miss}) = 0 THEN 'string'
       WHEN bool_and(regexp_full_match({c}, {_INT})) FILTER (WHERE NOT {miss}) THEN 'bigint'
       WHEN bool_and(regexp_full_match({c}, {_DEC})) FILTER (WHERE NOT {miss}) THEN 'double'
       ELSE 'string' END,
  CAST(count(*) FILTER (WHERE {miss}) AS BIGINT),
  CAST(count(DISTINCT {c}) FILTER (WHERE NOT {miss}) AS BIGINT),
  CAST(count(*) AS BIGINT) FROM {source}"""


def _profile(source: str) -> str:
    return "\nUNION ALL\n".join(_profile_column(i + 1, c, source) for i, c in enumerate(RAW_COLUMNS))


# Whole-feed column profile: type, missing and distinct present values.
PROFILE_RAW_PLAYS_SQL = _profile("raw_plays")
# The same profile over the 2,000 lowest line numbers.
PROFILE_FIRST_ROWS_SQL = _profile("(SELECT * FROM raw_plays ORDER BY line_no LIMIT 2000) f")


def _schema_column(pos: int, c: str) -> str:
    if c == "line_no":
        return f"SELECT {pos} AS position, 'line_no' AS column_name, 'bigint' AS data_type"
    nn = f"{c} IS NOT NULL"
    return f"""SELECT {pos}, '{c}',
  CASE WHEN count(*) FILTER (WHERE {nn}) = 0 THEN 'string'
       WHEN bool_and(regexp_full_match({c}, {_INT}) AND TRY_CAST({c} AS INTEGER) IS NOT NULL) FILTER (WHERE {nn}) THEN 'int'
       WHEN bool_and(regexp_full_match({c}, {_INT}) AND TRY_CAST({c} AS BIGINT) IS NOT NULL) FILTER (WHERE {nn}) THEN 'bigint'
       WHEN bool_and(regexp_full_match({c}, {_DEC})) FILTER (WHERE {nn}) THEN 'double'
       ELSE 'string' END
FROM raw_plays"""


# The schema a header-and-inference CSV read gives (only empty fields missing).
PROFILE_SCHEMA_SQL = "\nUNION ALL\n".join(_schema_column(i + 1, c) for i, c in enumerate(RAW_COLUMNS))

# Present values per text column with counts and in-column rank.
PROFILE_VALUE_COUNTS_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM raw_plays "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) GROUP BY {c}"
        for c in RAW_COLUMNS if c != "line_no"
    )
    + ")\nSELECT column_name, value, CAST(count AS BIGINT) AS count, "
    "CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS BIGINT) AS rank FROM v"
)


def _source_profile() -> str:
    parts = []
    tables = {DB_TABLES[n]: NORMALIZED[n].schema for n in DB_TABLES}
    tables["csv_plays"] = FLAT_SCHEMA
    for t, schema in tables.items():
        for f in schema.fields:
            c = f.name
            nulls = f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c}))" if f.dataType.typeName() == "double" else ")")
            val = f"CASE WHEN NOT isnan({c}) THEN CAST({c} AS VARCHAR) END" if f.dataType.typeName() == "double" else f"CAST({c} AS VARCHAR)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST({nulls} AS BIGINT) AS nulls, CAST(count(DISTINCT {val}) AS BIGINT) AS distinct_values FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


# Rows, nulls and distinct values of every source column.
PROFILE_SOURCES_SQL = _source_profile()
