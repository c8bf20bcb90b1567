"""DuckDB reference queries for the video jobs that read no workbook. Tests compare each job's output against them."""

STAMPS = r"""
stamped AS (
    SELECT v.*, video_date,
           coalesce(video_type = 0 AND trim(video_code, ' ') <> '' AND m.menu_id IS NOT NULL, false) AS eligible,
           printf(e'\r\r拍攝日期: %s\r廣告日期: %s', shoot_date::DATE::VARCHAR, video_date::VARCHAR) AS notice,
           ' \(物業編號: [^()]*\)' AS tag_form,
           '\r\r拍攝日期: \d{4}-\d\d-\d\d\r廣告日期: \d{4}-\d\d-\d\d' AS notice_form,
           regexp_extract_all(coalesce(video_title, ''), tag_form) AS found_tags,
           regexp_extract_all(coalesce(video_description, ''), notice_form) AS found_notices
    FROM videos v LEFT JOIN menus m ON m.menu_id = v.menu_id)"""

PREVIEW = "FROM videos ORDER BY video_id LIMIT 100"

COMPLIANCE = f"""
WITH {STAMPS}
SELECT video_id, len(found_tags)::INT AS tags, len(found_notices)::INT AS notices,
       CASE WHEN shoot_date IS NULL OR video_date IS NULL THEN 'dates_unknown' WHEN notices = 0 THEN 'no_notice'
            WHEN found_notices[-1] <> notice THEN 'stale_notice' WHEN tags = 0 THEN 'no_tag'
            ELSE 'compliant' END AS status
FROM stamped WHERE eligible"""

BACKFILLED_NOTICES = f"""
WITH {STAMPS},
judged AS (
    SELECT *, (eligible AND video_description NOT LIKE '%拍攝日期: %' AND notice IS NOT NULL) IS TRUE AS updated
    FROM stamped)
SELECT video_id, video_description || if(updated, notice, '') AS video_description, updated FROM judged"""

DEDUPLICATED_STAMPS = f"""
WITH {STAMPS}
SELECT video_id,
       array_to_string(list_transform(regexp_split_to_array(video_title, tag_form), lambda piece, i:
           piece || if(list_position(found_tags, found_tags[i]) = i, found_tags[i], '')), '') AS video_title,
       array_to_string(list_transform(regexp_split_to_array(video_description, notice_form), lambda piece, i:
           piece || if(list_position(found_notices, found_notices[i]) = i, found_notices[i], '')), '')
           AS video_description,
       (len(found_tags) - list_unique(found_tags))::INT AS tags_removed,
       (len(found_notices) - list_unique(found_notices))::INT AS notices_removed
FROM stamped"""

REFRESHED_NOTICES = f"""
WITH {STAMPS}, judged AS (SELECT *, eligible AND notice IS NOT NULL AS due FROM stamped)
SELECT video_id,
       if(due, regexp_replace(video_description, notice_form, notice, 'g'), video_description) AS video_description,
       if(due, len(list_filter(found_notices, lambda shown: shown <> notice)), 0)::INT AS notices_fixed
FROM judged"""

DUPLICATE_WORKBOOKS = """
SELECT file_name, min(file_name) OVER alike AS copy_of, count(*) OVER alike AS files
FROM correction_books WINDOW alike AS (PARTITION BY content) QUALIFY file_name <> copy_of"""
