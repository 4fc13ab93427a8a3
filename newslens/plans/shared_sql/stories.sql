distinct_headlines AS (
    SELECT *, row_number() OVER (ORDER BY first_time, headline) AS id
    FROM (
        SELECT headline, list_distinct(any_value(words)) AS words, min(event_time) AS first_time,
            count(*) AS articles
        FROM headlines
        GROUP BY headline
    )
),
uses AS (SELECT id, first_time, len(words) AS size, unnest(words) AS word FROM distinct_headlines),
-- A set that shares 80% of another's words holds one of any fifth, plus one, of those words.
rarest AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM uses)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY n, word) <= size // 5 + 1
),
candidates AS (
    SELECT DISTINCT a.id AS a, b.id AS b
    FROM rarest a JOIN rarest b ON a.word = b.word AND a.id <> b.id
    WHERE b.first_time BETWEEN a.first_time - INTERVAL 48 HOUR AND a.first_time + INTERVAL 48 HOUR
),
links AS (
    SELECT a, b
    FROM candidates JOIN distinct_headlines x ON x.id = a JOIN distinct_headlines y ON y.id = b
    WHERE 5 * len(list_intersect(x.words, y.words)) >= 4 * list_unique(x.words || y.words)
),
reached AS (
    SELECT id, id AS origin FROM distinct_headlines
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
),
members AS (
    SELECT * FROM distinct_headlines JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
),
stories AS (
    SELECT
        headline, first_time, articles,
        arg_min(headline, id) OVER w AS story,
        count(*) OVER w AS story_headlines,
        (sum(articles) OVER w)::BIGINT AS story_articles
    FROM members
    WINDOW w AS (PARTITION BY origin)
)
