"""DuckDB SQL reference implementations of some of :mod:`.queries`, used to check results in tests."""

from tripcast.llm.quality_rules import STOP_WORDS

QUALITY_VERDICTS = rf"""
    WITH split AS (
        SELECT doc_id, row_number() OVER () AS row_no, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(body, chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ),
    windows AS (
        SELECT row_no, place,
            word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
        FROM (
            SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
        )
        WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
    ),
    repeats AS (
        SELECT row_no, count(DISTINCT place + shift) AS repeated
        FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1),
            range(3) AS shifts(shift)
        GROUP BY row_no
    ),
    judged AS (
        SELECT doc_id, len(words) AS n_words,
            length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(repeated, 0) AS n_repeat_words,
            concat_ws(',',
                CASE WHEN n_words < 50 THEN 'too_short' END,
                CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
                CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
                    THEN 'word_length' END,
                CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
                CASE WHEN 5 * len(regexp_extract_all(body, '\p{{Lu}}')) > 2 * word_chars
                    THEN 'capitals' END,
                CASE WHEN n_words > 50 * len(list_filter(words,
                    lambda word: lower(word) IN {STOP_WORDS})) THEN 'stop_words' END,
                CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
                CASE WHEN 9 * len(lines) < 10 * len(list_filter(lines,
                    lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')))
                    THEN 'bullet_lines' END,
                CASE WHEN 3 * len(lines) < 10 * len(list_filter(lines,
                    lambda line: regexp_matches(line, '(\.\.\.|…)[\s\v]*$')))
                    THEN 'ellipsis_lines' END
            ) AS failed_rules
        FROM split LEFT JOIN repeats USING (row_no)
    )
    SELECT * EXCLUDE failed_rules, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        failed_rules = '' AS kept, failed_rules
    FROM judged"""

SIMILAR_DOCUMENT_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
        FROM (
            SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                generate_subscripts(words, 1) AS place
            FROM split
        )
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner
        FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
    ),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
    FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""
