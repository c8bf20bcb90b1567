"""DuckDB reference queries for the agent jobs. Tests compare each job's output with its query result."""

from lintel.plans.hierarchy.duckdb_sql import BUILDING_DISTRICTS

CREDITS = """
claims AS (
    FROM agent_records WHERE kind IN ('form3', 'form5', 'key') AND signed_at IS NOT NULL AND agent_no IS NOT NULL),
entries AS (
    SELECT *, 'first_' || kind AS role FROM claims
    UNION ALL SELECT *, 'only_trust_' || kind FROM claims WHERE is_exclusive AND kind <> 'key'),
credits AS (FROM entries QUALIFY row_number() OVER (PARTITION BY cuntcode, role ORDER BY signed_at, agent_no) = 1)"""

SCORING_FEED = f"""
WITH {CREDITS}, advertised AS (SELECT cuntcode FROM agent_records INTERSECT SELECT cuntcode FROM posts)
SELECT a.cuntcode, status_category, status_category_name,
       max(agent_no) FILTER (role = 'first_form3') AS first_form3_agent_no,
       max(agent_no) FILTER (role = 'first_form5') AS first_form5_agent_no,
       max(agent_no) FILTER (role = 'only_trust_form3') AS only_trust_form3_agent_no,
       max(agent_no) FILTER (role = 'only_trust_form5') AS only_trust_form5_agent_no,
       max(agent_no) FILTER (role = 'first_key') AS key_agent_no
FROM advertised a LEFT JOIN credits c ON c.cuntcode IS NOT DISTINCT FROM a.cuntcode
LEFT JOIN units u ON u.cuntcode = a.cuntcode
WHERE greatest(length(a.cuntcode), length(status_category_name), 0) <= 40
GROUP BY ALL HAVING coalesce(max(length(agent_no)), 0) <= 32"""

MONTHLY_APPENDS = """
SELECT date_trunc('month', entered_at)::DATE AS batch_month, count(*) FILTER (wide IS NOT TRUE) AS appended,
       count(*) FILTER (wide) AS rejected
FROM (SELECT *, length(cuntcode) > 40 OR length(agent_no) > 32 AS wide FROM agent_records) GROUP BY ALL"""

ADVERTISED_UNITS = """
SELECT cuntcode, count(DISTINCT ad_id) AS ads, max(ts) AS last_seen FROM posts WHERE ts >= '2025-02-10' GROUP BY ALL"""

ADVERTISED_UNIT_STATUS = """
SELECT cuntcode, status_category, status_category_name FROM units
WHERE cuntcode IN (SELECT cuntcode FROM posts) AND greatest(length(cuntcode), length(status_category_name)) <= 40"""

CREDIT_CHANGES = f"""
WITH {CREDITS},
dated AS (SELECT *, date_trunc('quarter', entered_at)::DATE AS batch_start FROM claims WHERE cuntcode IS NOT NULL),
standings AS (
    SELECT DISTINCT cuntcode, kind, batch_start,
           min(struct_pack(signed_at, agent_no)) OVER (PARTITION BY cuntcode, kind ORDER BY batch_start) AS best
    FROM dated),
steps AS (
    SELECT *, lag(best.agent_no) OVER (PARTITION BY cuntcode, kind ORDER BY batch_start) AS previous FROM standings)
SELECT cuntcode, kind, batch_start, if(previous IS NULL, 'insert', 'update') AS action, best.agent_no AS agent_no,
       best.signed_at AS signed_at, previous AS previous_agent_no
FROM steps WHERE previous IS DISTINCT FROM best.agent_no"""

FIRST_AGENTS = f"""
WITH {CREDITS},
agents AS (
    SELECT cuntcode, kind, agent_no, min(signed_at) AS signed_at, bool_or(is_exclusive) AS exclusive
    FROM claims WHERE cuntcode IS NOT NULL GROUP BY ALL)
SELECT cuntcode, kind, agent_no, signed_at, lead(agent_no) OVER race AS runner_up,
       (epoch_us(lead(signed_at) OVER race) - epoch_us(signed_at)) // 1000000 AS lead_seconds,
       count(*) OVER field AS agents, count(*) FILTER (exclusive) OVER field AS exclusive_agents
FROM agents
WINDOW field AS (PARTITION BY cuntcode, kind), race AS (PARTITION BY cuntcode, kind ORDER BY signed_at, agent_no)
QUALIFY row_number() OVER race = 1"""

UNMATCHED_CODES = """
WITH codes AS (
    SELECT cuntcode, 'posts' AS found_in, count(*) AS row_count FROM posts GROUP BY ALL
    UNION ALL SELECT cuntcode, 'agent_records', count(*) FROM agent_records GROUP BY ALL)
SELECT a.cuntcode, a.found_in, a.row_count, min(b.cuntcode) AS near_match
FROM codes a
LEFT JOIN codes b ON b.found_in <> a.found_in AND upper(trim(b.cuntcode, ' ')) = upper(trim(a.cuntcode, ' '))
WHERE a.cuntcode IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (b.cuntcode = a.cuntcode) = 0"""

CREDIT_COUNTS = f"""
WITH {CREDITS}
SELECT agent_no, count(*) FILTER (role = 'first_form3') AS first_form3,
       count(*) FILTER (role = 'first_form5') AS first_form5,
       count(*) FILTER (role = 'only_trust_form3') AS only_trust_form3,
       count(*) FILTER (role = 'only_trust_form5') AS only_trust_form5,
       count(*) FILTER (role = 'first_key') AS first_key, count(DISTINCT cuntcode) AS credited_units
FROM credits WHERE cuntcode IN (SELECT cuntcode FROM posts) GROUP BY ALL"""

TOP_AGENTS = f"""
WITH {CREDITS}, {BUILDING_DISTRICTS}
SELECT district, (row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, agent_no))::INT AS place, agent_no,
       count(*) AS credits, count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM credits JOIN units u USING (cuntcode) JOIN building_districts d ON d.centabldg = rtrim(u.centabldg, ' ')
WHERE role LIKE 'first_form%' AND district IS NOT NULL AND cuntcode IN (SELECT cuntcode FROM posts)
GROUP BY district, agent_no QUALIFY place <= 10"""

PRIOR_FORMS = f"""
WITH {CREDITS},
ads AS (
    SELECT ad_id, cuntcode, agent_no, min(ts) AS first_seen FROM posts
    WHERE cuntcode IS NOT NULL AND agent_no IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT a.ad_id, a.cuntcode, a.agent_no, first_seen,
       max(signed_at) FILTER (f.agent_no = a.agent_no AND signed_at <= first_seen) AS form_signed_at,
       CASE WHEN form_signed_at IS NOT NULL THEN 'covered' WHEN bool_or(f.agent_no = a.agent_no) THEN 'signed_later'
            ELSE 'no_form' END AS status,
       count(DISTINCT f.agent_no) FILTER (f.agent_no <> a.agent_no AND signed_at <= first_seen) AS other_agents
FROM ads a LEFT JOIN claims f ON f.cuntcode = a.cuntcode AND f.kind <> 'key' GROUP BY 1, 2, 3, 4"""

AD_COVERAGE = f"""
WITH {BUILDING_DISTRICTS},
stock AS (
    SELECT district, status_category,
           EXISTS (FROM posts p WHERE rtrim(p.cuntcode, ' ') = rtrim(u.cuntcode, ' ')) AS posted,
           EXISTS (FROM agent_records r
                   WHERE rtrim(r.cuntcode, ' ') = rtrim(u.cuntcode, ' ') AND kind IN ('form3', 'form5')) AS signed
    FROM units u LEFT JOIN building_districts d ON d.centabldg = rtrim(u.centabldg, ' '))
SELECT district, status_category, count(*) AS unit_count, count(*) FILTER (signed) AS with_form,
       count(*) FILTER (posted) AS advertised, count(*) FILTER (posted AND NOT signed) AS advertised_without_form,
       avg(posted::INT) AS coverage
FROM stock GROUP BY ALL"""
