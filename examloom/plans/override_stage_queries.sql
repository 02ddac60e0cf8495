-- The users and solutions that are paired if high-risk matches also get their guideline's low-risk exams.
SELECT r.user_id, s.examsolution_id AS solution_id, md5(r.user_id || '-' || s.examsolution_id) AS checkupitem_id,
       s.risktype, min(r.rule_id) AS rule_id, count(*) AS arrivals
FROM user_rules r JOIN exam_solutions s ON s.examguideline_id = r.guideline_id
WHERE r.sysflag = 'toGenerate' AND r.status = 'match'
  AND (s.risktype = r.risktype OR (r.risktype = 'high' AND s.risktype = 'low'))
GROUP BY r.user_id, s.examsolution_id, s.risktype
