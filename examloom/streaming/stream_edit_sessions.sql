-- Each user's runs of edits that are at most ten minutes apart.
WITH gaps AS (
    SELECT *, epoch_us(lastmodifiedon) - lag(epoch_us(lastmodifiedon)) OVER timeline AS gap
    FROM (SELECT DISTINCT * FROM profile_edits WHERE user_id IS NOT NULL AND lastmodifiedon IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY lastmodifiedon, edit_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY user_id ORDER BY lastmodifiedon, edit_id) AS run
    FROM gaps
)
SELECT user_id, min(lastmodifiedon) AS session_start, max(lastmodifiedon) AS session_end, count(*) AS edit_count,
       last(edit_id ORDER BY lastmodifiedon, edit_id) AS last_edit_id
FROM numbered GROUP BY user_id, run
