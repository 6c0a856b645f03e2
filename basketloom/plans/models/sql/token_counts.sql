SELECT build_id, win_rate, (SELECT count(*) FROM $token_vocabulary)::INT AS vocabulary_size,
       list(token_index ORDER BY token_index) AS token_indexes, list(n ORDER BY token_index) AS counts
FROM (SELECT build_id, win_rate, token_index, count(*)::INT AS n
      FROM (SELECT build_id, win_rate, unnest(string_split(glyph_ids, ',')) AS token FROM glyph_builds)
      JOIN $token_vocabulary USING (token)
      GROUP BY ALL)
GROUP BY build_id, win_rate
