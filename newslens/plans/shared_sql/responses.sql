bodies AS (
    SELECT
        poll_id,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        status,
        CASE WHEN status = 200 AND json_valid(body)
            THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM feed_responses
),
elements AS (
    SELECT poll_id, fetched_at, unnest(listed) AS item, generate_subscripts(listed, 1) - 1 AS place
    FROM (SELECT *, json_extract(body, '$.articles[*]') AS listed FROM bodies)
),
items AS (
    SELECT
        poll_id,
        place::INTEGER AS item_index,
        fetched_at,
        item ->> 'url' AS url,
        item ->> 'title' AS title,
        item ->> 'description' AS description,
        item ->> 'sourceCommonName' AS source_common_name,
        item ->> 'domain' AS domain,
        item ->> 'sourceCountry' AS source_country,
        item ->> 'seendate' AS seendate
    FROM elements
    WHERE json_type(item) = 'OBJECT'
)
