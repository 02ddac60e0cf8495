-- The counters after every waiting match was added to them.
SELECT checkuppackage_id, sum(matched)::INTEGER AS matchedrules, sum(made)::INTEGER AS generatedrules,
       if(sum(matched) > sum(made), 'inprocess', 'ready') AS status
FROM (
    SELECT checkuppackage_id, matchedrules AS matched, generatedrules AS made FROM rule_counters
    UNION ALL
    SELECT user_id, 1, 1 FROM user_rules WHERE sysflag = 'toGenerate' AND status = 'match'
)
GROUP BY checkuppackage_id
