WITH
-- include responses,
ordered AS (
    SELECT
        *,
        row_number() OVER w AS place,
        count(body) OVER w AS run,
        lead(fetched_at) OVER w AS next_at
    FROM bodies
    WINDOW w AS (ORDER BY fetched_at, poll_id)
)
SELECT
    arg_min(poll_id, place) AS first_poll_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at,
    arg_max_null(next_at, place) AS recovered_at,
    count(*) AS failed_polls
FROM ordered
WHERE body IS NULL
GROUP BY run
HAVING count(*) >= 2
