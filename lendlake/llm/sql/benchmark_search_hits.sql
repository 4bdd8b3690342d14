WITH lowered AS (
  SELECT is_item, id, row_number() OVER () AS row_no,
         translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), terms AS MATERIALIZED (
  SELECT is_item, id, row_no,
         unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM lowered
), counted AS (
  SELECT row_no, id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), postings AS (
  SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY row_no) AS n,
         (SELECT count(DISTINCT row_no) FROM counted) AS n_docs,
         (SELECT sum(tf) FROM counted) AS n_terms
  FROM counted
), scores AS (
  SELECT asked.id AS item_id, row_no, doc_id,
         sum(floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT
             * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms)))
         )::BIGINT AS score
  FROM postings JOIN (SELECT DISTINCT id, term FROM terms WHERE is_item) AS asked USING (term)
  GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
