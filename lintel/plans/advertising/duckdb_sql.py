"""DuckDB reference queries for the advertising reports. Tests compare each job's output with its reference query."""

from datetime import date, timedelta

from lintel.plans.hierarchy.duckdb_sql import BUILDING_DISTRICTS, REPAIR

MEASURES = """
    count(DISTINCT ad_id) AS ads, sum(counted)::BIGINT AS hits, sum(counted) / count(DISTINCT ad_id) AS hit_rate"""

REPORTS = f"""{BUILDING_DISTRICTS},
reports AS (
    SELECT DISTINCT * EXCLUDE (hits), coalesce(hits, 0) AS counted, date_trunc('week', ts)::DATE AS week_start
    FROM posts WHERE ts IS NOT NULL),
located AS (
    SELECT r.*, district FROM reports r LEFT JOIN building_districts d ON d.centabldg = rtrim(r.centabldg, ' ')),
ad_weeks AS (SELECT district, week_start, ad_id, sum(counted)::BIGINT AS counted FROM located GROUP BY ALL),
weekly AS (SELECT district, week_start, {MEASURES} FROM located GROUP BY ALL)"""

WEEKLY_REPORT = f"""
WITH {REPORTS}
SELECT w.*, w.ads - p.ads AS ads_change, w.hits - p.hits AS hits_change, w.hit_rate - p.hit_rate AS hit_rate_change
FROM weekly w LEFT JOIN weekly p ON p.district IS NOT DISTINCT FROM w.district AND p.week_start = w.week_start - 7"""

RESTATED_WEEKS = f"""
WITH {REPORTS},
loads AS (
    SELECT district, week_start, {MEASURES},
           nullif(count(DISTINCT ad_id) FILTER (received_at < '2025-01-06'), 0) AS ads_before,
           (sum(counted) FILTER (received_at < '2025-01-06'))::BIGINT AS hits_before
    FROM located GROUP BY ALL)
SELECT *, CASE WHEN ads_before IS NULL THEN 'new' WHEN ads <> ads_before OR hits <> hits_before THEN 'restated'
               ELSE 'unchanged' END AS action
FROM loads"""

_WEEK_COLUMNS = ", ".join(
    f"max(amount) FILTER (week_start = '{monday}') AS w_{monday:%Y_%m_%d}"
    for monday in (date(2024, 10, 7) + timedelta(weeks=offset) for offset in range(20))
)

SLICER_COMPARISON = f"""
WITH {REPORTS},
kept AS (
    SELECT 'all' AS selection, * FROM located
    UNION ALL SELECT 'online_homes', * FROM located WHERE segment IN ('sale', 'rent') AND channel IN ('web', 'app')
    UNION ALL SELECT 'other_channels', * FROM located WHERE channel IN ('affiliate', 'kiosk') OR channel IS NULL),
lines AS (
    SELECT selection, false AS is_total, district, week_start, {MEASURES} FROM kept GROUP BY ALL
    UNION ALL SELECT selection, true, NULL, week_start, {MEASURES} FROM kept GROUP BY ALL),
cells AS (
    SELECT w.selection, w.is_total, w.district, w.week_start,
           unnest(['ads', 'hits', 'hit_rate', 'ads_change', 'hits_change', 'hit_rate_change']) AS measure,
           unnest([w.ads, w.hits, w.hit_rate, w.ads - p.ads, w.hits - p.hits, w.hit_rate - p.hit_rate]) AS amount
    FROM lines w LEFT JOIN lines p ON p.selection = w.selection AND p.is_total = w.is_total
         AND p.district IS NOT DISTINCT FROM w.district AND p.week_start = w.week_start - 7)
SELECT selection, is_total, district, measure, {_WEEK_COLUMNS} FROM cells GROUP BY ALL"""

WEEKLY_PIVOT = f"""
WITH {REPORTS},
amounts AS (
    SELECT district, week_start, unnest(['ads', 'hit_rate']) AS measure, unnest([ads, hit_rate]) AS amount
    FROM weekly WHERE week_start BETWEEN '2024-10-07' AND '2025-02-17')
SELECT district, measure, {_WEEK_COLUMNS} FROM amounts GROUP BY ALL"""

SLICED_TOTALS = f"""
WITH {REPORTS}
SELECT grouping(district, week_start, segment)::INT AS rolled_up, district, week_start, segment, {MEASURES}
FROM located WHERE segment IN ('sale', 'rent') AND channel IN ('web', 'app')
GROUP BY CUBE (district, week_start, segment) HAVING count(*) > 0"""

WEEKLY_DRILLDOWN = f"""
WITH {REPORTS}, {REPAIR}
SELECT week_start, (4 - bit_count(grouping(terr, district, area, cestcode)))::INT AS depth, terr AS territory,
       district, area AS hma, cestcode, count(DISTINCT ad_id) AS ads, count(DISTINCT p.cuntcode) AS advertised_units,
       sum(counted)::BIGINT AS hits, hits / ads AS hit_rate
FROM reports r JOIN published p ON rtrim(p.cuntcode, ' ') = rtrim(r.cuntcode, ' ')
GROUP BY week_start, ROLLUP (terr, district, area, cestcode) HAVING grouping(terr) = 0"""

WEEKLY_AS_FILED = f"""
WITH {REPORTS},
filings AS (
    SELECT centabldg, entered_at, max(district) AS district FROM mapping WHERE district IS NOT NULL GROUP BY ALL)
SELECT district, week_start, {MEASURES}
FROM reports r ASOF LEFT JOIN filings f ON f.centabldg = rtrim(r.centabldg, ' ') AND r.ts >= f.entered_at
GROUP BY ALL"""

TOP_ADS = f"""
WITH {REPORTS}
SELECT district, week_start,
       (row_number() OVER (PARTITION BY district, week_start ORDER BY counted DESC, ad_id))::INT AS place, ad_id,
       counted AS hits, counted / nullif(sum(counted) OVER (PARTITION BY district, week_start), 0) AS share
FROM ad_weeks QUALIFY place <= 5"""

ROLLING_WEEKS = f"""
WITH {REPORTS}
SELECT w.district, w.week_start, {MEASURES}, count(DISTINCT a.week_start)::INT AS active_weeks
FROM weekly w JOIN ad_weeks a
    ON a.district IS NOT DISTINCT FROM w.district AND a.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY ALL"""

AD_TURNOVER = f"""
WITH {REPORTS},
marks AS (
    SELECT district, ad_id, min(week_start) OVER (PARTITION BY district, ad_id) AS debut,
           unnest([week_start, week_start + 7]) AS monday, unnest([true, false]) AS present
    FROM ad_weeks),
states AS (
    SELECT district, ad_id, debut, monday, bool_or(present) AS active, bool_or(NOT present) AS was_active
    FROM marks WHERE monday <= (SELECT max(week_start) FROM reports) GROUP BY ALL)
SELECT district, monday AS week_start, count(*) FILTER (monday = debut) AS new_ads,
       count(*) FILTER (active AND was_active) AS continuing_ads,
       count(*) FILTER (NOT was_active AND monday > debut) AS returning_ads, count(*) FILTER (NOT active) AS dropped_ads
FROM states GROUP BY ALL"""

COHORT_CURVE = f"""
WITH {REPORTS},
aged AS (SELECT *, min(week_start) OVER (PARTITION BY ad_id) AS cohort_week FROM reports),
curve AS (SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS age_weeks, {MEASURES} FROM aged GROUP BY ALL)
SELECT *, ads / first(ads) OVER (PARTITION BY cohort_week ORDER BY age_weeks) AS retention FROM curve"""

HIT_RATE_OUTLIERS = f"""
WITH {REPORTS},
centred AS (
    SELECT district, week_start, hit_rate, median(hit_rate) OVER (PARTITION BY district) AS median_rate FROM weekly)
SELECT *, median(abs(hit_rate - median_rate)) OVER (PARTITION BY district) AS spread,
       spread > 0 AND abs(hit_rate - median_rate) > 5 * spread AS is_outlier
FROM centred"""

COMPLETENESS = f"""
WITH {REPORTS},
looks AS (SELECT *, unnest([0, 1, 3, 7, 14]) AS days_after FROM reports),
judged AS (SELECT *, received_at < week_start + 7 + days_after AS arrived FROM looks)
SELECT week_start, days_after, count(*) FILTER (arrived) AS reports, sum(counted * arrived::INT)::BIGINT AS hits,
       avg(arrived::INT) AS share
FROM judged GROUP BY ALL"""

HITS_BRIDGE = f"""
WITH {REPORTS},
moved_on AS (SELECT district, week_start + 7 AS week_start, ad_id, counted AS earlier FROM ad_weeks),
paired AS (
    SELECT district, week_start, ad_id, max(counted) AS later, max(earlier) AS earlier
    FROM (FROM ad_weeks UNION ALL BY NAME FROM moved_on) GROUP BY ALL)
SELECT district, week_start, (sum(later) - sum(earlier))::BIGINT AS hits_change,
       sum(if(earlier IS NULL, later, 0))::BIGINT AS from_arriving_ads,
       coalesce(sum(later - earlier), 0)::BIGINT AS from_continuing_ads,
       sum(if(later IS NULL, -earlier, 0))::BIGINT AS from_dropped_ads
FROM paired GROUP BY ALL HAVING hits_change IS NOT NULL"""

REPORT_RECONCILIATION = f"""
WITH {REPORTS}, {REPAIR},
routed AS (
    SELECT week_start, counted, r.district AS reported_in, p.district AS placed_in,
           p.district IS NOT NULL AND p.district IS DISTINCT FROM r.district AS moved
    FROM located r LEFT JOIN published p ON rtrim(p.cuntcode, ' ') = rtrim(r.cuntcode, ' ')),
entries AS (
    SELECT *, reported_in AS district, true AS in_report FROM routed
    UNION ALL SELECT *, placed_in, false FROM routed WHERE placed_in IS NOT NULL)
SELECT district, week_start, sum(if(in_report, counted, 0))::BIGINT AS report_hits,
       sum(if(placed_in IS NULL, counted, 0))::BIGINT AS unpublished_hits,
       sum(if(moved AND in_report, counted, 0))::BIGINT AS moved_out_hits,
       sum(if(moved AND NOT in_report, counted, 0))::BIGINT AS moved_in_hits,
       sum(if(in_report, 0, counted))::BIGINT AS drilldown_hits
FROM entries GROUP BY ALL"""
