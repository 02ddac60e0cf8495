-- The stored rules after Prepare.
WITH catalog_rules AS (
    SELECT *, 'high' AS risktype, highriskdefine AS riskdefine, highriskexpression AS ruleexpression FROM guidelines
    UNION ALL
    SELECT *, 'low', lowriskdefine, lowriskexpression FROM guidelines
), due AS (
    SELECT p.user_id || '-' || c.risktype || '-' || c.examguideline_id AS rule_id, p.user_id,
           c.examguideline_id AS guideline_id, c.originate, c.description, c.concernedfactors, c.riskdefine,
           d.name AS disease_name, c.risktype, c.ruleexpression, 'pending' AS status, 'toMatch' AS sysflag,
           TIMESTAMPTZ '2024-02-01 00:00:00+00' AS createdon, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS modifiedon,
           NULL::VARCHAR AS worker
    FROM profiles p
    JOIN catalog_rules c ON c.status = '已发布' AND p.lastmodifiedon > p.lastevaluatedon
    LEFT JOIN diseases d ON d.disease_id = c.disease_id
)
SELECT * FROM user_rules WHERE rule_id NOT IN (SELECT rule_id FROM due)
UNION ALL
SELECT r.* REPLACE (due.status AS status, due.sysflag AS sysflag, due.modifiedon AS modifiedon)
FROM user_rules r JOIN due ON due.rule_id = r.rule_id
UNION ALL
SELECT * FROM due WHERE rule_id NOT IN (SELECT rule_id FROM user_rules)
