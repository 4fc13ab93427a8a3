searched AS (
    SELECT *, list_transform(
        [title, description],
        lambda field: ' ' || lower(array_to_string(regexp_extract_all(field, '[\p{L}\p{Nd}]+'), ' ')) || ' '
    ) AS fields
    FROM entries
),
matching_entries AS (
    SELECT *, list_filter(
        ['carbon emissions', 'renewable energy', 'sustainability'],
        lambda term: contains(fields[1], ' ' || term || ' ') OR contains(fields[2], ' ' || term || ' ')
    ) AS terms
    FROM searched
    WHERE len(terms) > 0
)
