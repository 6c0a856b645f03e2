WITH files AS (
         SELECT file_id, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM review_files
         WHERE folder = 'inbox' AND NOT ends_with(file_name, '.json') AND NOT ends_with(file_name, '.csv')),
     lines AS (
         SELECT file_id, generate_subscripts(lines, 1) AS line_no,
                regexp_replace(unnest(lines), '\A[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+\z', '', 'g') AS review
         FROM files)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS pos, review
FROM lines
WHERE review <> ''
