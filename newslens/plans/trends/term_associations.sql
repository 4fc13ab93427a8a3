WITH
-- include articles,
titles AS (SELECT DISTINCT title, words FROM articles WHERE detected_lang = 'en' AND title IS NOT NULL),
uses AS (SELECT row_number() OVER (ORDER BY title) AS id, unnest(list_distinct(words)) AS word FROM titles),
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM uses),
pairs AS (
    SELECT a.word AS term_a, b.word AS term_b, count(*) AS together, a.n AS titles_a, b.n AS titles_b
    FROM counted a JOIN counted b ON a.id = b.id AND a.word < b.word
    GROUP BY ALL
)
SELECT pairs.*, ln(together * total / (titles_a * titles_b)) AS pmi
FROM pairs, (SELECT count(*) AS total FROM titles)
WHERE together >= 5 AND together * total >= 3 * titles_a * titles_b
