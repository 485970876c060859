-- Needs words(token). The term of each token that is no stop word: possessives and the Russian stemmer come last.
WITH kept AS (
    SELECT token, regexp_replace(stem, '[''’]s$', '') AS w
    FROM {{english_stems}}
    WHERE token NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
), regions AS (
    SELECT token, unnest(regexp_extract(replace(w, 'ё', 'е'), '^([^аеиоуыэюя]*.?)(.*)$', ['head', 'rv']))
    FROM kept
    WHERE w NOT IN (SELECT word FROM stop_words WHERE lang = 'ru')
), tried AS (
    SELECT *,
           regexp_replace(rv, '(?:([ая])|[иы])(?:в|вши|вшись)$', '\1') AS no_gerund,
           regexp_replace(rv, 'с[яь]$', '') AS plain,
           regexp_replace(
               plain,
               '(?:([ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ)?(?:[еиыо][ейм]|[иы]ми|[ео]го|[ео]му|[иы]х|[уюое]ю|[ая]я)$',
               '\1'
           ) AS no_adjective,
           regexp_replace(
               plain,
               '(?:([ая])(?:л[аио]?|н[аоы]?|[ей]те|й|ем|[ею]т|ть|ешь|нно)'
               || '|[иы]л[аио]?|ен[аоы]?|[еу]й(?:те)?|ите|[иы]м|ят|у[ею]т|[иы]ть?|ишь|у?ю)$',
               '\1'
           ) AS no_verb,
           regexp_replace(
               plain, '(?:[ео]в|[иь][еюя]|(?:ия|я|а)(?:ми|м|х)|[еи]и|и?е[йм]|о[йм]|ий|[аеийоуыьюя])$', ''
           ) AS no_noun
    FROM regions
), uninflected AS (
    SELECT token, head, regexp_replace(CASE
        WHEN no_gerund <> rv THEN no_gerund
        WHEN no_adjective <> plain THEN no_adjective
        WHEN no_verb <> plain THEN no_verb
        ELSE no_noun
    END, 'и$', '') AS rv
    FROM tried
), underived AS (
    SELECT * REPLACE (if(
        regexp_matches(head || rv, '([аеиоуыэюя][^аеиоуыэюя].*){2}ость?$'), regexp_replace(rv, 'ость?$', ''), rv
    ) AS rv)
    FROM uninflected
)
SELECT token, head || if(rv LIKE '%ь', rv[:-2], regexp_replace(regexp_replace(rv, 'ейше?$', ''), 'нн$', 'н')) AS term
FROM underived
