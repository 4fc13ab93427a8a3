WITH
-- include messages,
members AS (
    SELECT msg_offset, day, member.key AS field, arg_max(member.type, member.id) AS kind
    FROM messages, json_each(payload) AS member
    GROUP BY ALL
)
SELECT
    day,
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    list_contains((SELECT fields FROM declared), field) AS declared
FROM members
GROUP BY day, field, json_type
