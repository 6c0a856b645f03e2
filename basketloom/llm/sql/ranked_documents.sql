WITH texts AS (
         SELECT false AS is_item, doc_id AS id, text FROM documents
         UNION ALL SELECT true, item_id, text FROM benchmark),
     terms AS (
         SELECT is_item, id, term, count(*) AS tf
         FROM (SELECT is_item, id,
                      unnest(regexp_extract_all(
                          translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
               FROM texts)
         GROUP BY ALL),
     lengths AS (SELECT id, sum(tf)::BIGINT AS n FROM terms WHERE NOT is_item GROUP BY ALL),
     corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
     weights AS (
         SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
         FROM terms, corpus WHERE NOT is_item GROUP BY term, n_docs),
     scores AS (
         SELECT item.id AS item_id, doc.id AS doc_id,
                sum(item.tf * w * (1000000000 * doc.tf // (1000 * doc.tf + 12 * (75 + 25 * n * n_docs // n_terms))))::BIGINT
                    AS score
         FROM terms item JOIN terms doc USING (term) JOIN weights USING (term) JOIN lengths ON lengths.id = doc.id, corpus
         WHERE item.is_item AND NOT doc.is_item
         GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
