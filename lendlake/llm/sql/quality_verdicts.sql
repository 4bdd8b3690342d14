WITH stop_words AS (
    SELECT regexp_extract_all('
        a an and are as at be but by for from had has have he in is it not of on or she that the
        they this to was we were which with you
        als am auch auf aus bei das dem den der des die ein eine er es für hat im in ist mit nach
        nicht sich sie sind und von wird zu
        au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que
        qui se sont sur un une à
        al como con de del el en es la las lo los más no para pero por que se sin son su sus un una
        y', '\S+') AS words
), spellings AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM (SELECT unnest(words) AS word FROM stop_words)
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS MATERIALIZED (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM tokens WINDOW in_order AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS n
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc, three) > 1))
    GROUP BY doc
), stops AS (
    SELECT doc, count(*) AS n FROM tokens SEMI JOIN spellings USING (word) GROUP BY doc
), counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           coalesce(stops.n, 0) AS n_stop_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^ *[-*•] ')))
               AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \r]*$')))
               AS n_ellipsis_lines
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN stops USING (doc)
), measured AS (
    SELECT *,
           n_words::DOUBLE AS length,
           n_repeat_words / greatest(n_words, 1) AS repeat_ratio,
           word_chars / greatest(n_words, 1) AS mean_word_length,
           n_symbols / greatest(n_words, 1) AS symbol_ratio,
           n_stop_words / greatest(n_words, 1) AS stop_word_ratio,
           n_dup_lines / greatest(n_lines, 1) AS duplicate_line_ratio,
           n_bullet_lines / greatest(n_lines, 1) AS bullet_line_ratio,
           n_ellipsis_lines / greatest(n_lines, 1) AS ellipsis_line_ratio
    FROM counts
), judged AS (
    SELECT *,
           list_filter([if(n_words < 50, 'length', NULL),
                        if(100 * n_repeat_words > 50 * n_words, 'repeat_ratio', NULL),
                        if(mean_word_length NOT BETWEEN 2.5 AND 12, 'mean_word_length', NULL),
                        if(symbol_ratio > 0.2, 'symbol_ratio', NULL),
                        if(stop_word_ratio < 0.04, 'stop_word_ratio', NULL),
                        if(duplicate_line_ratio > 0.5, 'duplicate_line_ratio', NULL),
                        if(bullet_line_ratio > 0.9, 'bullet_line_ratio', NULL),
                        if(ellipsis_line_ratio > 0.5, 'ellipsis_line_ratio', NULL)],
                       lambda rule: rule IS NOT NULL) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept,
       * EXCLUDE (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
FROM judged
