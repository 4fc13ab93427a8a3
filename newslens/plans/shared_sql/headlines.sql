headlines AS (
    SELECT *, array_to_string(words, ' ') AS headline FROM articles WHERE len(words) >= 4
)
