-- Scores each (id, text) of the preceding table `texts`.
tokens AS (
    SELECT id, has_lower, unnest(found) AS written, generate_subscripts(found, 1) AS place
    FROM (
        SELECT id, regexp_matches(text, '\p{Ll}') AS has_lower,
            regexp_extract_all(text, '[\p{L}'']+') AS found
        FROM texts
    )
),
looked_up AS (
    SELECT
        t.*,
        CASE WHEN kind = 'valence' THEN weight END AS valence,
        CASE WHEN kind = 'booster' THEN weight ELSE 0 END AS boost,
        CASE WHEN kind = 'negator' THEN -0.74::DOUBLE ELSE 1 END AS flip
    FROM tokens t LEFT JOIN sentiment_lexicon ON token = lower(written)
),
token_values AS (
    SELECT
        id,
        place,
        sign(valence) * (
            abs(valence)
            + CASE WHEN has_lower AND written = upper(written) AND written <> lower(written)
                THEN 0.733 ELSE 0 END
            + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w
        ) * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w AS value,
        min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY id) AS contrast
    FROM looked_up
    WINDOW w AS (PARTITION BY id ORDER BY place)
),
sums AS (
    SELECT id, sum(value * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END) AS s
    FROM token_values
    GROUP BY id
),
scores AS (
    SELECT
        id,
        s + sign(s) * 0.292 * least(4, length(text) - length(replace(text, '!', ''))) AS pushed,
        CASE WHEN abs(s) > 1e-9 THEN round(pushed / sqrt(pushed * pushed + 15), 4) ELSE 0 END AS new_score,
        CASE WHEN new_score >= 0.05 THEN 'positive' WHEN new_score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS new_label
    FROM texts LEFT JOIN sums USING (id)
)
