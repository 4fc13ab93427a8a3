-- Reads each text of the preceding table `spellings`.
instants AS (
    SELECT spelling, CASE
        WHEN regexp_full_match(spelling, '\d{8}T\d{6}Z') THEN try_strptime(spelling, '%Y%m%dT%H%M%SZ')
        WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(spelling AS TIMESTAMPTZ)))
        END AS instant
    FROM (SELECT DISTINCT spelling FROM spellings)
)
