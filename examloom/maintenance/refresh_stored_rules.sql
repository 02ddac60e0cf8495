-- The stored rules that differ from their published guideline, after they took its current values.
WITH catalog_rules AS (
    SELECT *, 'high' AS risktype, highriskdefine AS riskdefine, highriskexpression AS ruleexpression FROM guidelines
    UNION ALL
    SELECT *, 'low', lowriskdefine, lowriskexpression FROM guidelines
)
SELECT r.rule_id, r.user_id, r.guideline_id, c.originate, c.description, c.concernedfactors, c.riskdefine,
       d.name AS disease_name, r.risktype, c.ruleexpression,
       if(r.ruleexpression IS DISTINCT FROM c.ruleexpression, 'pending', r.status) AS status,
       if(r.ruleexpression IS DISTINCT FROM c.ruleexpression, 'toMatch', r.sysflag) AS sysflag,
       r.createdon, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS modifiedon, r.worker,
       r.ruleexpression IS DISTINCT FROM c.ruleexpression AS requeued
FROM user_rules r
JOIN catalog_rules c ON c.examguideline_id = r.guideline_id AND c.risktype = r.risktype AND c.status = '已发布'
LEFT JOIN diseases d ON d.disease_id = c.disease_id
WHERE r.rule_id = r.user_id || '-' || r.risktype || '-' || r.guideline_id
  AND [r.originate, r.description, r.concernedfactors, r.riskdefine, r.disease_name, r.ruleexpression]
      IS DISTINCT FROM [c.originate, c.description, c.concernedfactors, c.riskdefine, d.name, c.ruleexpression]
