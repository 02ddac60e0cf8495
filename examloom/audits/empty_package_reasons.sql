-- For every profile without items, the stage at which it dropped out.
SELECT p.user_id,
       CASE WHEN p.lastmodifiedon > p.lastevaluatedon THEN 'awaiting_prepare'
            WHEN count(r.rule_id) = 0 THEN 'no_rules'
            WHEN bool_or(r.sysflag = 'toGenerate' AND r.status = 'match') THEN 'awaiting_generate'
            WHEN bool_or(r.sysflag = 'toMatch' AND r.status = 'pending') THEN 'awaiting_match'
            WHEN bool_or(r.status = 'done') THEN 'items_removed'
            WHEN bool_or(r.status = 'match') THEN 'no_solution'
            ELSE 'no_match' END AS reason,
       count(r.rule_id) AS rule_count, k.status AS package_status
FROM profiles p
LEFT JOIN user_rules r ON r.user_id = p.user_id
LEFT JOIN checkup_packages k ON k.checkuppackage_id = p.user_id
WHERE NOT EXISTS (SELECT 1 FROM checkup_items i WHERE i.user_id = p.user_id)
GROUP BY p.user_id, p.lastmodifiedon, p.lastevaluatedon, k.status
