WITH
-- include articles,
-- include headlines,
runs AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n
    FROM (SELECT DISTINCT source, headline FROM headlines WHERE named_source IS NOT NULL)
)
SELECT
    a.source AS source_a, b.source AS source_b, count(*) AS shared,
    a.n AS headlines_a, b.n AS headlines_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM runs a JOIN runs b ON a.headline = b.headline AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n
HAVING count(*) >= 2
