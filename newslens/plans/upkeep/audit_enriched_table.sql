WITH counted AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (sentiment NOT IN ('positive', 'negative', 'neutral')) AS bad_label,
        count(*) FILTER (isnan(sentiment_score) OR abs(sentiment_score) > 1) AS score_out_of_range,
        count(*) FILTER (detected_lang = 'en' AND sentiment_score IS NULL) AS english_without_score,
        count(*) FILTER (detected_lang <> 'en' AND sentiment_score IS NOT NULL) AS foreign_with_score,
        count(*) FILTER (sentiment <> CASE
            WHEN detected_lang <> 'en' OR isnan(sentiment_score) THEN 'neutral'
            WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative'
            ELSE 'neutral'
        END) AS label_mismatch,
        count(*) FILTER (title IS NULL AND source IS NULL AND source_country IS NULL) AS no_content,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles_enriched)) AS exact_repeat
    FROM articles_enriched
)
SELECT rule, violations, checked
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
