"""DuckDB reference queries for the cross-domain jobs. Tests compare each job's output with its query result."""

from lintel.plans.advertising.duckdb_sql import WEEKLY_REPORT
from lintel.plans.agents.duckdb_sql import SCORING_FEED
from lintel.plans.hierarchy.duckdb_sql import UNIT_HIERARCHY
from lintel.plans.operations.links import FOREIGN_KEYS

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, count(*) AS row_count, count(*) - count(link) AS null_keys,
           count(link) FILTER (orphan) AS orphan_rows, count(DISTINCT link) FILTER (orphan) AS orphan_keys
    FROM (SELECT link, link NOT IN (SELECT rtrim({key}::VARCHAR, ' ') FROM {parent}) AS orphan
          FROM (SELECT rtrim({key}::VARCHAR, ' ') AS link FROM {table}))"""
    for table, (key, parent) in FOREIGN_KEYS.items()
)

RESUMED_RUN = f"""
SELECT 'hierarchy_refresh' AS job, count(*) AS rows_published, 1 AS finished_in_attempt FROM ({UNIT_HIERARCHY})
UNION ALL SELECT 'agent_score_feed', count(*), 2 FROM ({SCORING_FEED})
UNION ALL SELECT 'weekly_ad_report', count(*), 2 FROM ({WEEKLY_REPORT})"""


def utf16_length(text: str) -> str:
    """Return a SQL expression for a string's length in UTF-16 code units, or 0 for null."""
    return rf"coalesce(length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g')), 0)"


RECORDS_WITHIN_LENGTH_LIMITS = f"FROM agent_records WHERE {utf16_length('cuntcode')} <= 40 AND {utf16_length('agent_no')} <= 32"
