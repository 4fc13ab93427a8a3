WITH
-- include articles,
ranked AS (
    SELECT day, source, count(*) AS n,
        row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, source)::INTEGER AS rank
    FROM articles
    WHERE named_source IS NOT NULL
    GROUP BY day, source
)
SELECT
    this.day, this.rank, this.source, this.n AS articles,
    earlier.rank AS previous_rank, coalesce(earlier.n, 0) AS previous_articles
FROM ranked this LEFT JOIN ranked earlier ON earlier.source = this.source AND earlier.day = this.day - 1
WHERE this.rank <= 20
