WITH
-- include articles,
peered AS (
    SELECT source, score, avg(score) OVER (
        PARTITION BY day ORDER BY source
        GROUPS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS peer
    FROM articles
    WHERE score IS NOT NULL AND named_source IS NOT NULL
)
SELECT
    source, count(*) AS articles, avg(score) AS mean_score, avg(peer) AS peer_score,
    avg(score) - avg(peer) AS bias
FROM peered
WHERE peer IS NOT NULL
GROUP BY source
HAVING count(*) >= 10
