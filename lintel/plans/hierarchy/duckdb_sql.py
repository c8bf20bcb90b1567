"""DuckDB reference queries for the hierarchy jobs. Tests compare each job's output with its query result."""

MAPPING = """
mapping AS (
    SELECT rtrim(centaest, ' ') AS centaest, rtrim(centabldg, ' ') AS centabldg, rtrim(hma_code, ' ') AS hma_code,
           rtrim(hma, ' ') AS hma, rtrim(street, ' ') AS street, rtrim(district, ' ') AS district,
           rtrim(terr, ' ') AS terr, entered_at
    FROM building_hma)"""

BUILDING_DISTRICTS = f"""{MAPPING},
building_districts AS (SELECT centabldg, max(district) AS district FROM mapping GROUP BY ALL)"""

RULE_LINKS = f"""{MAPPING},
links(rule, key1, key2, parent, centabldg, entered_at) AS (
    SELECT 'dist_terr', district, NULL, terr, centabldg, entered_at FROM mapping
    UNION ALL SELECT 'hma_terr', hma, district, terr, centabldg, entered_at FROM mapping
    UNION ALL SELECT 'hma_dist', hma, NULL, district, centabldg, entered_at FROM mapping WHERE hma NOT LIKE '其他%'
    UNION ALL SELECT 'est_terr', centaest, NULL, terr, centabldg, entered_at FROM mapping
    UNION ALL SELECT 'est_dist', centaest, NULL, district, centabldg, entered_at FROM mapping
    UNION ALL SELECT 'est_hma', centaest, NULL, hma, centabldg, entered_at FROM mapping
    UNION ALL SELECT 'bldg_est', centabldg, NULL, centaest, centabldg, entered_at FROM mapping)"""

REPAIR = """
repaired AS (
    SELECT *
    FROM (SELECT centabldg, max(centaest) AS centaest, max(street) AS street FROM mapping GROUP BY ALL)
    JOIN (SELECT centaest, max(hma_code) AS hma_code FROM mapping GROUP BY ALL) USING (centaest)
    JOIN (SELECT hma_code, max(hma) AS hma, max(district) AS district FROM mapping GROUP BY ALL) USING (hma_code)
    JOIN (SELECT district, max(terr) AS terr FROM mapping GROUP BY ALL) USING (district)
    WHERE centabldg IS NOT NULL),
published AS (
    SELECT u.* EXCLUDE (centabldg), b.* EXCLUDE (centabldg, centaest), e.* EXCLUDE (centaest), r.*,
           CASE WHEN r.hma = '其他' THEN '其他(' || r.district || ')' ELSE r.hma END AS area
    FROM units u
    JOIN buildings b ON rtrim(b.centabldg, ' ') = rtrim(u.centabldg, ' ')
    JOIN estates e ON rtrim(e.centaest, ' ') = rtrim(b.centaest, ' ')
    JOIN repaired r ON r.centabldg = rtrim(b.centabldg, ' ') AND r.centaest = rtrim(e.centaest, ' '))"""

UNIT_HIERARCHY = f"""
WITH {MAPPING}, {REPAIR}
SELECT cuntcode, trim(y_axis, ' ') AS floor, trim(x_axis, ' ') AS flat, cblgcode,
       trim(c_property, ' ') AS building_ch_name, trim(e_property, ' ') AS building_en_name, cestcode,
       trim(c_estate, ' ') || trim(c_phase, ' ') AS estate_ch_name,
       ltrim(trim(e_estate, ' ') || ' ' || trim(e_phase, ' '), ' ') AS estate_en_name,
       if(street IN ('', '未劃分'), '未劃分(' || district || ')', area) AS street,
       area AS hma, district, terr AS territory
FROM published"""

RULE_RESULTS = f"""
WITH {RULE_LINKS},
children AS (SELECT rule, count(DISTINCT parent) AS parents FROM links GROUP BY rule, key1, key2),
rules(rule, child, parent) AS (VALUES
    ('dist_terr', 'DISTRICT', 'TERRITORY'), ('hma_terr', 'HMA', 'TERRITORY'), ('hma_dist', 'HMA', 'DISTRICTS'),
    ('est_terr', 'ESTATE', 'TERRITORY'), ('est_dist', 'ESTATE', 'DISTRICTS'), ('est_hma', 'ESTATE', 'HMA'),
    ('bldg_est', 'BUILDING', 'ESTATE')),
counts AS (
    SELECT rule, child, parent, count(parents) AS children, count(*) FILTER (parents > 1) AS offenders
    FROM rules LEFT JOIN children USING (rule) GROUP BY ALL)
SELECT rule, children, offenders, offenders = 0 AS passed, max(offenders) OVER () = 0 AS all_passed,
       if(offenders > 0, printf('The following %s are pointing to multiple %s:', child, parent), NULL) AS message
FROM counts"""

RULE_VIOLATIONS = f"""
WITH {RULE_LINKS}
SELECT rule, key1, key2, count(DISTINCT parent) AS parents, min(parent) AS least_parent, max(parent) AS greatest_parent
FROM links GROUP BY ALL HAVING parents > 1"""

CASE_INSENSITIVE_VIOLATIONS = f"""
WITH {RULE_LINKS}
SELECT rule, lower(key1) AS key1, lower(key2) AS key2, count(DISTINCT lower(parent)) AS parents
FROM links GROUP BY ALL HAVING parents > 1"""

SUSPECT_ROWS = f"""
WITH {RULE_LINKS},
voted AS (SELECT *, count(*) OVER (PARTITION BY rule, key1, key2, parent) AS votes FROM links WHERE parent IS NOT NULL),
judged AS (
    SELECT *, first(parent) OVER (PARTITION BY rule, key1, key2 ORDER BY votes DESC, parent DESC) AS usual_parent
    FROM voted)
SELECT rule, key1, key2, centabldg, parent, usual_parent, count(*) AS row_count
FROM judged WHERE parent <> usual_parent GROUP BY ALL"""

AREA_NAME_CONFLICTS = f"""
WITH {MAPPING}
SELECT hma_code, hma, count(*) OVER code AS names, count(*) AS row_count, count(DISTINCT centabldg) AS buildings,
       coalesce(hma = max(hma) OVER code, false) AS is_kept
FROM mapping WHERE hma_code IS NOT NULL GROUP BY hma_code, hma
WINDOW code AS (PARTITION BY hma_code) QUALIFY names > 1"""

PARENT_CHOICES = f"""
WITH {MAPPING},
links(level, child, parent) AS (
    SELECT 'building', centabldg, centaest FROM mapping UNION ALL SELECT 'estate', centaest, hma_code FROM mapping
    UNION ALL SELECT 'area', hma_code, district FROM mapping UNION ALL SELECT 'district', district, terr FROM mapping),
marked AS (
    SELECT *, parent = max(parent) OVER (PARTITION BY level, child) AS chosen,
           count(parent) OVER (PARTITION BY level, child, parent) AS votes
    FROM links WHERE child IS NOT NULL)
SELECT level, child, max(parent) AS chosen_parent, count(DISTINCT parent) AS candidates,
       avg(chosen::INT) AS support, max(votes) > count(*) FILTER (chosen) AS outvoted
FROM marked GROUP BY ALL"""

RESOLVED_MAPPING = f"""
WITH {MAPPING}, {REPAIR}
SELECT r.centaest, m.centabldg, r.hma_code, n.hma, m.street, r.district, r.terr
FROM mapping m JOIN repaired r USING (centabldg)
JOIN (SELECT DISTINCT hma_code, hma FROM mapping) n ON n.hma_code = r.hma_code"""

DUPLICATE_UNITS = f"""
WITH {MAPPING}, {REPAIR},
counted AS (
    SELECT cuntcode, centabldg, (SELECT count(*) FROM mapping m WHERE m.centabldg = p.centabldg) AS mapping_rows,
           (SELECT count(DISTINCT [m.hma]) FROM mapping m WHERE m.hma_code = p.hma_code) AS area_names
    FROM published p)
SELECT *, mapping_rows * area_names AS copies FROM counted WHERE copies > 1"""

DROPPED_UNITS = f"""
WITH {MAPPING}, {REPAIR}
SELECT u.cuntcode, rtrim(u.centabldg, ' ') AS centabldg,
       CASE WHEN b.centabldg IS NULL THEN 'no_building'
            WHEN e.centaest IS NULL THEN 'no_estate'
            WHEN NOT EXISTS (FROM mapping m WHERE m.centabldg = rtrim(u.centabldg, ' ')) THEN 'unmapped'
            WHEN rtrim(u.centabldg, ' ') NOT IN (SELECT centabldg FROM repaired) THEN 'unresolved'
            ELSE 'estate_mismatch' END AS reason
FROM units u
LEFT JOIN buildings b ON rtrim(b.centabldg, ' ') = rtrim(u.centabldg, ' ')
LEFT JOIN estates e ON rtrim(e.centaest, ' ') = rtrim(b.centaest, ' ')
WHERE u.cuntcode NOT IN (SELECT cuntcode FROM published)"""

REPAIR_CHANGES = f"""
WITH {MAPPING}, {REPAIR},
compared AS (
    SELECT centabldg, unnest(['centaest', 'hma_code', 'hma', 'district', 'terr']) AS field,
           unnest([m.centaest, m.hma_code, m.hma, m.district, m.terr]) AS raw_value,
           unnest([r.centaest, r.hma_code, r.hma, r.district, r.terr]) AS repaired_value
    FROM mapping m JOIN repaired r USING (centabldg)),
changes AS (SELECT *, count(*) AS row_count FROM compared WHERE raw_value IS DISTINCT FROM repaired_value GROUP BY ALL)
SELECT *, (SELECT count(*) FROM units u WHERE rtrim(u.centabldg, ' ') = c.centabldg) AS unit_count FROM changes c"""

NODE_COUNTS = f"""
WITH {MAPPING}, {REPAIR},
paths AS (
    SELECT [terr, district, area, centaest, centabldg] AS path, centabldg, unnest(range(6))::INT AS depth
    FROM published),
nodes AS (
    SELECT depth, path[:depth] AS node, count(*) AS unit_count, count(DISTINCT centabldg) AS building_count
    FROM paths GROUP BY ALL)
SELECT depth, node[1] AS territory, node[2] AS district, node[3] AS hma, node[4] AS centaest, node[5] AS centabldg,
       unit_count, building_count,
       CASE WHEN depth > 0 THEN unit_count / sum(unit_count) OVER (PARTITION BY depth, node[:depth - 1]) END
           AS share_of_parent
FROM nodes"""

DEPENDENCY_PROFILE = f"""
WITH {MAPPING},
names AS (SELECT unnest(['centaest', 'centabldg', 'hma_code', 'hma', 'street', 'district', 'terr']) AS name,
                 unnest(range(1, 8)) AS place),
pairs AS (
    SELECT a.name AS child_column, b.name AS parent_column, a.place AS i, b.place AS j
    FROM names a JOIN names b ON a.place <> b.place),
records AS (SELECT [centaest, centabldg, hma_code, hma, street, district, terr] AS fields FROM mapping),
votes AS (
    SELECT i, j, fields[i] AS child, fields[j] AS parent, count(*) AS n
    FROM pairs JOIN records ON fields[i] IS NOT NULL AND fields[j] IS NOT NULL GROUP BY ALL),
children AS (SELECT i, j, child, count(*) AS parents, sum(n) AS total, max(n) AS kept FROM votes GROUP BY ALL)
SELECT child_column, parent_column, count(child) AS children, count(*) FILTER (parents > 1) AS offenders,
       coalesce(sum(total - kept), 0)::BIGINT AS rows_to_fix, sum(kept) / sum(total) AS agreement
FROM pairs LEFT JOIN children USING (i, j) GROUP BY ALL"""

PLACEMENT_CHANGES = f"""
WITH entered AS (WITH {MAPPING} FROM mapping),
earlier AS (WITH mapping AS (FROM entered WHERE entered_at < '2025-01-01'), {REPAIR} FROM published),
later AS (WITH mapping AS (FROM entered), {REPAIR} FROM published)
SELECT cuntcode,
       CASE WHEN o.cuntcode IS NULL THEN 'insert' WHEN n.cuntcode IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.hma_code AS old_hma_code, o.district AS old_district, o.terr AS old_terr,
       n.hma_code AS new_hma_code, n.district AS new_district, n.terr AS new_terr
FROM earlier o FULL JOIN later n USING (cuntcode)
WHERE (o.hma_code, o.district, o.terr) IS DISTINCT FROM (n.hma_code, n.district, n.terr)"""

PLACEMENT_HISTORY = f"""
WITH {MAPPING},
winners AS (
    FROM mapping WHERE centabldg IS NOT NULL AND hma_code IS NOT NULL AND district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY centabldg, entered_at ORDER BY district DESC, hma_code DESC) = 1),
starts AS (
    FROM winners QUALIFY [hma_code, district]
        IS DISTINCT FROM lag([hma_code, district]) OVER (PARTITION BY centabldg ORDER BY entered_at))
SELECT centabldg, (row_number() OVER history)::INT AS version, hma_code, district, entered_at AS valid_from,
       lead(entered_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY centabldg ORDER BY entered_at)"""

ESTATE_CLUSTERS = f"""
WITH RECURSIVE {MAPPING},
listed AS (SELECT DISTINCT centaest, centabldg FROM mapping WHERE centaest IS NOT NULL AND centabldg IS NOT NULL),
edges AS (SELECT DISTINCT a.centaest AS here, b.centaest AS there FROM listed a JOIN listed b USING (centabldg)),
reach(origin, reached) AS (FROM edges UNION SELECT origin, there FROM reach JOIN edges ON here = reached)
SELECT origin AS centaest, min(reached) AS cluster_id, count(DISTINCT reached) AS estate_count,
       count(DISTINCT centabldg) AS building_count
FROM reach JOIN listed ON listed.centaest = reached GROUP BY origin HAVING estate_count > 1"""

_MAJORITY = """(
    SELECT {child}, {parent} FROM mapping GROUP BY {child}, {parent}
    QUALIFY row_number() OVER (PARTITION BY {child} ORDER BY count({parent}) DESC, {parent} DESC) = 1)"""

MAJORITY_MISMATCHES = f"""
WITH {MAPPING},
repaired AS (
    FROM (SELECT centabldg, max(centaest) AS centaest FROM mapping GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT centaest, max(hma_code) AS hma_code FROM mapping GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT hma_code, max(district) AS district FROM mapping GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT district, max(terr) AS terr FROM mapping GROUP BY ALL)),
voted AS (
    FROM {_MAJORITY.format(child="centabldg", parent="centaest")}
    NATURAL LEFT JOIN {_MAJORITY.format(child="centaest", parent="hma_code")}
    NATURAL LEFT JOIN {_MAJORITY.format(child="hma_code", parent="district")}
    NATURAL LEFT JOIN {_MAJORITY.format(child="district", parent="terr")}),
compared AS (
    SELECT centabldg, unnest(['centaest', 'hma_code', 'district', 'terr']) AS field,
           unnest([r.centaest, r.hma_code, r.district, r.terr]) AS repaired_value,
           unnest([v.centaest, v.hma_code, v.district, v.terr]) AS majority_value,
           r.district AS repaired_district, v.district AS majority_district, unnest(range(4)) AS height
    FROM repaired r JOIN voted v USING (centabldg))
SELECT * EXCLUDE (height), (SELECT count(*) FROM units u WHERE rtrim(u.centabldg, ' ') = c.centabldg) AS unit_count
FROM compared c WHERE repaired_value IS DISTINCT FROM majority_value
QUALIFY height = min(height) OVER (PARTITION BY centabldg)"""

SHARED_ADDRESSES = f"""
WITH {MAPPING}, {REPAIR}
SELECT centabldg, trim(y_axis, ' ') AS floor, trim(x_axis, ' ') AS flat, count(*) AS unit_count,
       min(cuntcode) AS least_unit, max(cuntcode) AS greatest_unit
FROM published GROUP BY ALL HAVING unit_count > 1"""
