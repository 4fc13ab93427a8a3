WITH texts AS (SELECT entry_id AS id, concat_ws(' ', title, description) AS text FROM feed_entries),
-- include scores
SELECT id AS entry_id, new_score AS sentiment_score, new_label AS sentiment FROM scores
