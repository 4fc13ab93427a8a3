WITH
-- include articles,
-- include bursts
SELECT * FROM bursts
WHERE last_time + INTERVAL 30 MINUTE
    <= (SELECT date_trunc('millisecond', max(last_time)) - INTERVAL 1 HOUR FROM bursts)
