-- Invalid UTF-8 is mended on the bytes' hex digits: each broken sequence becomes U+FFFD.
decoded AS (
    SELECT
        msg_offset,
        msg_value,
        make_timestamp(epoch_us(msg_timestamp)) AS event_time,
        try(decode(msg_value)) AS intact,
        coalesce(intact, decode(unhex(array_to_string(list_transform(
            regexp_extract_all(
                hex(msg_value),
                '(?:C[2-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                    || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'
            ),
            lambda part: CASE WHEN try(decode(unhex(part))) IS NULL THEN 'EFBFBD' ELSE part END
        ), '')))) AS content
    FROM topic_messages
),
messages AS (
    SELECT
        *,
        event_time::DATE AS day,
        date_trunc('hour', event_time) AS hour,
        payload ->> 'article_id' AS article_id,
        payload ->> 'tweet_id' AS tweet_id,
        payload ->> 'theme' AS theme,
        payload ->> 'source_country' AS source_country,
        payload ->> 'keyword' AS keyword,
        payload ->> 'title' AS title,
        payload ->> 'text' AS text,
        payload ->> 'url' AS url,
        payload ->> 'created_at' AS created_at,
        payload ->> 'published_at' AS published_at,
        payload ->> 'lang' AS lang,
        payload ->> 'source' AS source,
        payload ->> 'provider' AS provider
    FROM (
        SELECT *, CASE WHEN json_valid(content)
            THEN CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS payload
        FROM decoded
    )
),
declared AS (
    SELECT [
        'article_id', 'tweet_id', 'theme', 'source_country', 'keyword', 'title', 'text', 'url',
        'created_at', 'published_at', 'lang', 'source', 'provider'
    ] AS fields
)
