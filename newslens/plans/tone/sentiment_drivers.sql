WITH
-- include articles,
uses AS (
    SELECT day, score,
        unnest(list_distinct(list_transform(regexp_extract_all(title, '[\p{L}'']+'), lambda t: lower(t)))) AS token
    FROM articles
    WHERE score IS NOT NULL
),
counts AS (
    SELECT day, CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS polarity, token,
        count(*) AS articles, avg(score) AS mean_score
    FROM uses JOIN sentiment_lexicon USING (token)
    WHERE kind = 'valence' AND weight <> 0
    GROUP BY ALL
)
SELECT
    day, polarity,
    row_number() OVER (PARTITION BY day, polarity ORDER BY articles DESC, token)::INTEGER AS rank,
    token, articles, mean_score
FROM counts
QUALIFY rank <= 10
