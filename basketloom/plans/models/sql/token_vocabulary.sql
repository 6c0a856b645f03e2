SELECT token, 'g' || token AS feature, (row_number() OVER (ORDER BY token) - 1)::INT AS token_index,
       count(*) AS occurrences, count(DISTINCT build_id) AS build_count
FROM (SELECT build_id, unnest(string_split(glyph_ids, ',')) AS token FROM glyph_builds)
GROUP BY token
