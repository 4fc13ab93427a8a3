WITH RECURSIVE
-- include articles,
-- include headlines,
-- include stories
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, story)::INTEGER AS rank,
    story,
    count(*) AS articles,
    count(DISTINCT headline) AS headlines,
    count(DISTINCT named_source) AS sources
FROM headlines JOIN stories USING (headline)
GROUP BY day, story
QUALIFY rank <= 10
