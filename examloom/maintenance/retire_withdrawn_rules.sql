-- Per user and guideline that isn't published, the rules and items that go and the items that stay.
SELECT user_id, guideline_id, count(*) FILTER (fate = 'rule') AS rules_deleted,
       count(*) FILTER (fate = 'deleted') AS items_deleted, count(*) FILTER (fate = 'kept') AS items_kept
FROM (
    SELECT user_id, guideline_id, 'rule' AS fate FROM user_rules
    UNION ALL
    SELECT i.user_id, s.examguideline_id, if(i.status <> '已选中', 'deleted', 'kept')
    FROM checkup_items i JOIN exam_solutions s ON s.examsolution_id = i.solution_id
    WHERE i.user_id IS NOT NULL AND s.examguideline_id IS NOT NULL
)
WHERE guideline_id NOT IN (SELECT examguideline_id FROM guidelines WHERE status = '已发布')
GROUP BY user_id, guideline_id
