-- The waiting matches once they are off the queue, with their number of solutions.
SELECT r.rule_id, r.user_id, r.guideline_id, r.risktype, if(count(s.examsolution_id) > 0, 'done', 'match') AS status,
       'toRelease' AS sysflag, r.modifiedon, count(s.examsolution_id) AS solution_count
FROM user_rules r
LEFT JOIN exam_solutions s ON s.examguideline_id = r.guideline_id AND s.risktype = r.risktype
WHERE r.sysflag = 'toGenerate' AND r.status = 'match'
GROUP BY r.rule_id, r.user_id, r.guideline_id, r.risktype, r.modifiedon
