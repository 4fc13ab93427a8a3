WITH
-- include articles,
-- include bursts
SELECT * FROM bursts
