"""DuckDB reference queries for the survey jobs. The tests compare each job's output with its query's result."""

from lintel.plans.surveys.matrix import VIEWING_MATRIX_SCHEMA, VIEWING_PIVOT_SCHEMA
from lintel.plans.surveys.responses import VIEWING_SURVEY_ID


def _text(json_expr: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN ({json_expr}) ->> '$' END"
    )


def _build_pivot_expressions(schema: str) -> str:
    expressions = []
    for name, data_type in (column.split() for column in schema.split(",")[1:]):
        question, _, kind = name.rpartition("_")
        if data_type == "int":
            subquery = (
                f"sum(picked::INT)::INT FROM shown x WHERE column_name = '{name}'"
            )
        elif kind == "remarks":
            subquery = f"""string_agg(DISTINCT remark, ',' ORDER BY remark) FROM choices x
                       WHERE question_num = '{question}' AND with_remark"""
        else:
            subquery = (
                f"max(answer) FROM open_answers x WHERE question_num = '{question}'"
            )
        expressions.append(
            f"(SELECT {subquery} AND x.survey_id = r.survey_id AND x.respondent = r.respondent) AS {name}"
        )
    return ",\n".join(expressions)


EXTRACTS = rf"""
documents AS (SELECT *, CASE WHEN json_valid(answer_js) THEN answer_js END::JSON AS doc FROM survey_answers),
submissions AS (SELECT *, {_text("doc -> '$.staffNo'")} AS respondent FROM documents),
responses AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY survey_id, respondent ORDER BY create_date DESC NULLS LAST, answer_id DESC) AS is_latest
    FROM submissions WHERE respondent IS NOT NULL),
questions AS (SELECT survey_id, generate_subscripts(questions, 1) AS place, unnest(questions, recursive := true)
              FROM surveys),
asked AS (SELECT * EXCLUDE (doc, answer_js), doc -> js_path AS found FROM responses JOIN questions USING (survey_id)),
open_answers AS (SELECT *, {_text("found")} AS answer FROM asked WHERE is_open_question),
elements AS (
    SELECT * EXCLUDE (found), unnest(range(json_array_length(found)::BIGINT))::INT AS position,
           unnest(found -> '$[*]') AS element
    FROM asked WHERE NOT is_open_question),
choices AS (
    SELECT *, element ->> 'value' AS label, coalesce((element -> 'selected')::VARCHAR = 'true', false) AS picked,
           {_text("element -> 'remarks'")} AS remark,
           regexp_replace(label, '[^\pL\pN_]+', '_', 'g') AS clean_label,
           replace(question_num || '_' || clean_label, '__', '_') AS column_name
    FROM elements WHERE json_type(element -> 'value') = 'VARCHAR'),
votes AS (
    SELECT survey_id, respondent, place, question_num, label, bool_or(picked) AS picked
    FROM choices WHERE is_latest GROUP BY ALL),
members AS (SELECT staff_no AS respondent, max(division) AS division, max(grade) AS grade FROM survey_staff GROUP BY 1),
templates AS (
    SELECT survey_id, min(respondent) AS respondent FROM responses
    WHERE respondent IN (SELECT staff_no FROM survey_staff WHERE has_answered) GROUP BY ALL),
template_labels AS (
    SELECT DISTINCT survey_id, question_num, label, column_name
    FROM choices JOIN templates USING (survey_id, respondent)),
matrix_rows AS (
    SELECT survey_id, respondent FROM choices WHERE place = 1
    UNION SELECT survey_id, respondent FROM open_answers WHERE place = 1)"""

MATRIX = f"""
WITH {EXTRACTS}, shown AS (FROM choices SEMI JOIN template_labels USING (survey_id, column_name))
SELECT respondent, {_build_pivot_expressions(VIEWING_MATRIX_SCHEMA)} FROM matrix_rows r WHERE survey_id = '{VIEWING_SURVEY_ID}'"""

QUESTION_PIVOT = f"""
WITH {EXTRACTS}, shown AS (FROM choices WHERE question_num = 'q1')
SELECT respondent, {_build_pivot_expressions(VIEWING_PIVOT_SCHEMA)}
FROM (SELECT DISTINCT survey_id, respondent FROM responses) r WHERE survey_id = '{VIEWING_SURVEY_ID}'"""

EXPORT_SUMMARY = f"""
WITH {EXTRACTS},
names AS (
    SELECT survey_id, column_name FROM template_labels
    UNION ALL SELECT survey_id, question_num || if(is_open_question, '_answer', '_remarks') FROM questions
    WHERE is_open_question OR with_remark),
widths AS (SELECT survey_id, count(*) AS width, count(DISTINCT lower(column_name)) AS spellings FROM names GROUP BY 1),
uncovered AS (FROM questions ANTI JOIN template_labels USING (survey_id, question_num) WHERE NOT is_open_question),
heights AS (SELECT survey_id, count(*) AS height FROM matrix_rows GROUP BY ALL),
totals AS (
    SELECT survey_id, count(*) AS total
    FROM choices SEMI JOIN matrix_rows USING (survey_id, respondent)
    SEMI JOIN template_labels USING (survey_id, question_num, column_name) WHERE picked GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN len(questions) = 0 THEN 'no_questions'
                   WHEN survey_id IN (SELECT survey_id FROM uncovered) THEN 'no_choices'
                   WHEN spellings < width THEN 'name_collision' ELSE 'written' END AS status
    FROM surveys LEFT JOIN widths USING (survey_id) LEFT JOIN heights USING (survey_id)
    LEFT JOIN totals USING (survey_id))
SELECT survey_id, status, if(status = 'written', coalesce(height, 0), NULL) AS respondents,
       if(status = 'written', width + 1, NULL)::INT AS matrix_columns,
       if(status = 'written', coalesce(total, 0), NULL) AS picks
FROM judged"""

DROPPED_SELECTIONS = f"""
WITH {EXTRACTS},
judged AS (
    SELECT survey_id, question_num,
           CASE WHEN status <> 'written' THEN 'matrix' WHEN r.respondent IS NULL THEN 'row'
                WHEN t.column_name IS NULL THEN 'column' END AS lacking
    FROM choices JOIN (SELECT survey_id, status FROM ({EXPORT_SUMMARY})) USING (survey_id)
    LEFT JOIN matrix_rows r USING (survey_id, respondent)
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (label) FROM template_labels) t USING (survey_id, question_num, column_name)
    WHERE picked)
SELECT survey_id, question_num, count(*) AS picks, count(*) FILTER (lacking = 'matrix') AS without_matrix,
       count(*) FILTER (lacking = 'row') AS without_row, count(*) FILTER (lacking = 'column') AS without_column,
       count(*) FILTER (lacking IS NULL) AS in_matrix
FROM judged GROUP BY ALL"""

SUBMISSION_STATUS = f"""
WITH {EXTRACTS}
SELECT answer_id, survey_id, respondent,
       CASE WHEN coalesce(trim(answer_js, ' '), '') = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN respondent IS NULL THEN 'no_respondent'
            WHEN survey_id IS NULL OR survey_id NOT IN (SELECT survey_id FROM surveys) THEN 'unknown_survey'
            WHEN respondent NOT IN (SELECT staff_no FROM survey_staff) THEN 'unknown_staff' ELSE 'ok' END AS status
FROM submissions"""

REQUEST_CHECK = f"""
WITH {EXTRACTS},
ids AS (SELECT survey_id FROM surveys UNION SELECT survey_id FROM survey_answers WHERE survey_id IS NOT NULL)
SELECT survey_id, s.questions IS NOT NULL AS is_valid,
       if(is_valid, NULL, 'Invalid Survey Id. Please Double Check the Survey Id') AS message,
       coalesce(len(s.questions), 0)::INT AS question_count,
       (SELECT count(*) FROM responses r WHERE r.survey_id = ids.survey_id) AS responses,
       if(is_valid, respondent, NULL) AS template_respondent
FROM ids LEFT JOIN surveys s USING (survey_id) LEFT JOIN templates USING (survey_id)"""

CHOICE_ROWS = f"""
WITH {EXTRACTS}
SELECT answer_id, survey_id, respondent, question_num, position, label, clean_label, picked::INT AS is_selected,
       remark AS remarks
FROM choices"""

OPEN_ANSWERS = f"WITH {EXTRACTS} SELECT answer_id, survey_id, respondent, question_num, answer FROM open_answers"

NESTED_OPTIONS = f"""
WITH {EXTRACTS},
nested AS (
    SELECT c.*, d.doc -> replace(js_path, '].options', ']') AS parent
    FROM choices c JOIN documents d USING (answer_id) WHERE js_path LIKE '%].options')
SELECT survey_id, question_num, {_text("parent -> 'value'")} AS parent_label, label, count(*) AS offered,
       count(*) FILTER (nested.picked) AS picked,
       count(*) FILTER (nested.picked AND (parent -> 'selected')::VARCHAR IS DISTINCT FROM 'true')
           AS picked_without_parent
FROM nested GROUP BY ALL"""

CODEBOOK = f"""
WITH {EXTRACTS},
entries AS (
    SELECT survey_id, question_num, label, column_name, min(position) AS first_position,
           count(DISTINCT answer_id) AS responses, count(t.respondent) > 0 AS in_template
    FROM choices LEFT JOIN templates t USING (survey_id, respondent) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY survey_id, lower(column_name)) > 1 AS collides FROM entries"""

REMARKS = f"""
WITH {EXTRACTS},
joined AS (
    SELECT survey_id, question_num, respondent, count(DISTINCT remark) AS remark_count,
           string_agg(DISTINCT remark, ',' ORDER BY remark) AS remarks
    FROM choices WHERE with_remark AND remark IS NOT NULL GROUP BY ALL)
SELECT *, remarks.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace(chr(13), '&#x0D;')
           AS remarks_xml
FROM joined"""

DISCOVERED_PATHS = f"""
WITH {EXTRACTS},
top_level AS (
    SELECT answer_id, survey_id, '$.' || unnest(json_keys(doc)) AS js_path, unnest(doc -> '$.*') AS found
    FROM responses WHERE survey_id IS NOT NULL),
listed AS (
    SELECT answer_id, survey_id, js_path, unnest(range(json_array_length(found)::BIGINT)) AS i,
           unnest(found -> '$[*]') AS element
    FROM top_level),
candidates AS (
    SELECT answer_id, survey_id, js_path, element FROM listed
    UNION ALL SELECT answer_id, survey_id, js_path || '[' || i || '].options', unnest(element -> '$.options[*]')
    FROM listed),
findings(answer_id, survey_id, js_path, is_open_question, remarked) AS (
    SELECT answer_id, survey_id, js_path, true, false FROM top_level
    WHERE json_type(found) = 'VARCHAR' AND js_path <> '$.staffNo'
    UNION ALL SELECT answer_id, survey_id, js_path, false, json_type(element -> 'remarks') = 'VARCHAR'
    FROM candidates WHERE json_type(element -> 'value') = 'VARCHAR')
SELECT survey_id, js_path, f.is_open_question, count(DISTINCT answer_id) AS responses,
       coalesce(bool_or(remarked), false) AS with_remark, count(q.place) > 0 AS in_spec
FROM findings f LEFT JOIN questions q USING (survey_id, js_path) GROUP BY ALL"""

CHOICE_COUNTS = f"""
WITH {EXTRACTS}
SELECT survey_id, question_num, label, grouping(division) = 1 AS is_total, division, count(*) AS offered,
       count(*) FILTER (votes.picked) AS picked, avg(votes.picked::INT) AS share
FROM votes LEFT JOIN members USING (respondent) GROUP BY survey_id, question_num, label, ROLLUP (division)"""

CHOICE_CROSSTAB = f"""
WITH {EXTRACTS},
pairs AS (
    SELECT survey_id, respondent, a.question_num AS question_a, a.label AS label_a, b.question_num AS question_b,
           b.label AS label_b
    FROM votes a JOIN votes b USING (survey_id, respondent) WHERE a.picked AND b.picked AND a.place < b.place)
SELECT survey_id, question_a, label_a, question_b, label_b, both_picked, picked_a, picked_b, base,
       both_picked * base / (picked_a * picked_b) AS lift
FROM (SELECT * EXCLUDE (respondent), count(*) AS both_picked FROM pairs GROUP BY ALL)
NATURAL JOIN (SELECT * EXCLUDE (respondent, label_b), count(DISTINCT respondent) AS picked_a FROM pairs GROUP BY ALL)
NATURAL JOIN (SELECT * EXCLUDE (respondent, label_a), count(DISTINCT respondent) AS picked_b FROM pairs GROUP BY ALL)
NATURAL JOIN (SELECT survey_id, question_a, question_b, count(DISTINCT respondent) AS base FROM pairs GROUP BY ALL)"""

RESPONSE_RATES = f"""
WITH {EXTRACTS},
invited AS (SELECT *, unnest((SELECT list(survey_id) FROM surveys)) AS survey_id FROM members),
sent AS (SELECT survey_id, respondent, count(*) AS forms FROM responses GROUP BY ALL)
SELECT survey_id, division, count(*) AS staff, count(forms) AS respondents,
       count(*) FILTER (forms > 1) AS resubmitters, count(forms) / count(*) AS response_rate
FROM invited LEFT JOIN sent USING (survey_id, respondent) GROUP BY ALL"""

CURRENT_RESPONSES = f"""
WITH {EXTRACTS}
SELECT survey_id, respondent, answer_id, create_date, answer_js,
       count(*) OVER (PARTITION BY survey_id, respondent) AS submissions
FROM responses WHERE survey_id IS NOT NULL QUALIFY is_latest"""

FLAG_CHANGES = f"""
WITH {EXTRACTS},
flags AS (SELECT staff_no, count(*) FILTER (has_answered) > 0 AS was_flagged FROM survey_staff GROUP BY ALL)
SELECT coalesce(staff_no, respondent) AS staff_no, was_flagged, respondent IS NOT NULL AS has_answered,
       CASE WHEN was_flagged IS NULL THEN 'insert' WHEN was_flagged < has_answered THEN 'set'
            WHEN was_flagged > has_answered THEN 'clear' ELSE 'keep' END AS action
FROM flags FULL JOIN (SELECT DISTINCT respondent FROM responses) ON respondent = staff_no"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {EXTRACTS},
totals AS (
    SELECT survey_id, count(*) AS total, greatest(20, (count(*) * 15 + 99) // 100) AS needed
    FROM responses WHERE is_latest GROUP BY ALL),
items AS (
    SELECT survey_id, needed, question_num || '=' || label AS item, list(respondent) AS pickers
    FROM votes JOIN totals USING (survey_id) WHERE picked GROUP BY ALL HAVING count(*) >= needed),
grown(survey_id, picks, sharers) AS (
    SELECT survey_id, [item], pickers FROM items
    UNION ALL SELECT survey_id, list_append(picks, item), list_intersect(sharers, pickers)
    FROM grown JOIN items USING (survey_id) WHERE item > picks[-1] AND len(list_intersect(sharers, pickers)) >= needed)
SELECT survey_id, picks, len(sharers) AS respondents, len(sharers) / total AS support
FROM grown JOIN totals USING (survey_id)"""
