WITH texts AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         unnest([place, place + 1, place + 2]) places(covered)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, lang, source, body, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           n_lines - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), signals AS (
    SELECT *, if(signal > 0, 0.995 * pow(1.005 / 0.995, ceil(ln(signal) / ln(1.005 / 0.995))), 0) AS sketched
    FROM counts, LATERAL (
        VALUES (1, 'word_length', word_chars / n_words, 1.5), (2, 'symbols', n_symbols / word_chars, 0.03),
               (3, 'capitals', n_capitals / word_chars, 0.2), (4, 'repeated_lines', n_dup_lines / n_lines, 0.4),
               (5, 'repeated_words', n_repeat_words / n_words, 0.4)
    ) rules(place, rule, signal, slack)
    WHERE n_words > 0
), quartiles AS (
    SELECT rule, lang, source, grouping(lang, source) AS level,
           quantile_disc(sketched, 0.25) AS lower, quantile_disc(sketched, 0.75) AS upper
    FROM (SELECT DISTINCT lang, source, body, rule, sketched FROM signals WHERE NOT base_failed)
    GROUP BY rule, ROLLUP (lang, source)
    HAVING count(*) >= 100 OR level = 3
), judged AS (
    SELECT DISTINCT ON (doc_id, place) doc_id, place, s.rule, 3 * (upper - lower) + slack AS margin,
           signal > upper + margin OR (s.rule = 'word_length' AND signal < lower - margin) AS broken
    FROM signals s
    JOIN quartiles q ON q.rule = s.rule AND (level > 1 OR q.lang IS NOT DISTINCT FROM s.lang)
                                        AND (level > 0 OR q.source IS NOT DISTINCT FROM s.source)
    WHERE NOT base_failed
    ORDER BY level
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed IS NULL AS kept, coalesce(failed, '') AS reasons
FROM counts
LEFT JOIN (
    SELECT doc_id, string_agg(rule, ',' ORDER BY place) AS failed FROM judged WHERE broken GROUP BY doc_id
) USING (doc_id)
