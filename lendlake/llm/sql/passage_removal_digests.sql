WITH texts AS (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS MATERIALIZED (
  SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
  FROM texts
), windows AS (
  SELECT *, CASE WHEN place + 13 <= n THEN string_agg(word, ' ') OVER ahead END AS passage
  FROM words
  WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
  SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_later
  FROM windows
), covered AS (
  SELECT *, coalesce(bool_or(is_later) OVER behind, false) AS removed
  FROM judged
  WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
), kept AS (
  SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
  FROM covered WHERE NOT removed GROUP BY row_no
)
SELECT doc_id, len(words)::BIGINT AS n_words, (len(words) - coalesce(n_kept, 0))::BIGINT AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
