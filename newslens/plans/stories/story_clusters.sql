WITH RECURSIVE
-- include articles,
-- include headlines,
-- include stories
SELECT * FROM stories
