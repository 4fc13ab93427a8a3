WITH
-- include messages,
spellings AS (SELECT published_at AS spelling FROM messages),
-- include instants,
lags AS (
    SELECT source, list_sort(list((epoch_us(event_time) - epoch_us(instant)) / 1e6)) AS sorted
    FROM messages JOIN instants ON spelling = published_at
    WHERE instant IS NOT NULL
    GROUP BY source
)
SELECT
    source,
    len(sorted) AS messages,
    len(list_filter(sorted, lambda seconds: seconds < 0)) AS future_dated,
    sorted[(len(sorted) + 1) // 2] AS median_lag,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_lag,
    sorted[-1] AS max_lag
FROM lags
