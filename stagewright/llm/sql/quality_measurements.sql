-- The measurements behind the base policy, and its verdict.
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeated AS (
    SELECT row_no, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT row_no, unnest([place, place + 1, place + 2]) AS word
        FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
    )
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN repeated USING (row_no)
