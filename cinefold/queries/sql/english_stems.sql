-- Needs words(token). Porter's algorithm, with Y for a y that is a consonant.
WITH marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w,
           '[aeiouy][^aeiouy]' AS m1, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]' AS m2,
           '^[^aeiouy]+[aeiouy][^aeiouywxY]$' AS short
    FROM words
), step_1a AS (
    SELECT * REPLACE (regexp_replace(w, '(ss|i)es$|([^s])s$', '\1\2') AS w) FROM marked
), step_1b AS (
    SELECT * EXCLUDE (s) REPLACE (CASE
        WHEN w LIKE '%eed' THEN if(regexp_matches(w[:-4], m1), w[:-2], w)
        WHEN s = w OR NOT regexp_matches(s, '[aeiouy]') THEN w
        WHEN regexp_matches(s, '(at|bl|iz)$') OR regexp_matches(s, short) THEN s || 'e'
        WHEN s LIKE '%yY' OR s[-1] = s[-2] AND NOT contains('aeiouylsz', s[-1]) THEN s[:-2]
        ELSE s
    END AS w)
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS s FROM step_1a)
), step_1c AS (
    SELECT * REPLACE (regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w),
           MAP {'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize', 'bli': 'ble',
                'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize', 'ation': 'ate',
                'ator': 'ate', 'alism': 'al', 'iveness': 'ive', 'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al',
                'iviti': 'ive', 'biliti': 'ble', 'logi': 'log'} AS rules_2,
           MAP {'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '',
                'ness': ''} AS rules_3
    FROM step_1b
), step_2 AS (
    SELECT * EXCLUDE (s) REPLACE (if(s <> w AND regexp_matches(s, m1), s || rules_2[w[len(s) + 1:]], w) AS w)
    FROM (SELECT *, regexp_replace(w, array_to_string(map_keys(rules_2), '$|') || '$', '') AS s FROM step_1c)
), step_3 AS (
    SELECT * EXCLUDE (s) REPLACE (if(s <> w AND regexp_matches(s, m1), s || rules_3[w[len(s) + 1:]], w) AS w)
    FROM (SELECT *, regexp_replace(w, array_to_string(map_keys(rules_3), '$|') || '$', '') AS s FROM step_2)
), step_4 AS (
    SELECT * EXCLUDE (s) REPLACE (if(regexp_matches(s, m2), s, w) AS w)
    FROM (
        SELECT *, regexp_replace(
            w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1'
        ) AS s
        FROM step_3
    )
), step_5a AS (
    SELECT * REPLACE (if(w LIKE '%e' AND regexp_matches(w, m1) AND NOT regexp_matches(w[:-2], short), w[:-2], w) AS w)
    FROM step_4
)
SELECT token,
       if(len(token) < 3, token, replace(if(w LIKE '%ll' AND regexp_matches(w, m2), w[:-2], w), 'Y', 'y')) AS stem
FROM step_5a
