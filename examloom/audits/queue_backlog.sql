-- Per queue and guideline, the rules that aren't finished.
SELECT CASE sysflag || '/' || status WHEN 'toMatch/pending' THEN 'match' WHEN 'toGenerate/match' THEN 'generate'
       ELSE 'stranded' END AS queue,
       guideline_id, count(*) AS rule_count, count(DISTINCT user_id) AS user_count, min(modifiedon) AS oldest,
       count(*) FILTER (modifiedon < TIMESTAMPTZ '2024-01-25 00:00:00+00') AS stuck_count
FROM user_rules
WHERE coalesce(sysflag || '/' || status, '') NOT IN ('toGenerate/dismatch', 'toRelease/match', 'toRelease/done')
GROUP BY ALL
