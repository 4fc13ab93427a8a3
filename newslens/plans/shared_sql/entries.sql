entries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM feed_entries
)
