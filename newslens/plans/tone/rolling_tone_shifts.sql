WITH
-- include articles,
-- include hours,
sums AS (
    SELECT hour, count(score) AS scored, sum(score) AS total
    FROM hours LEFT JOIN articles USING (hour)
    GROUP BY hour
)
SELECT
    hour,
    scored,
    total / scored AS mean_score,
    coalesce(sum(scored) OVER w, 0)::BIGINT AS prior_scored,
    sum(total) OVER w / sum(scored) OVER w AS prior_mean,
    mean_score - prior_mean AS tone_shift
FROM sums
WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
