-- The twenty rules with the smallest hash of every guideline, risk type and verdict.
WITH decided AS (
    SELECT r.*, if(r.status = 'dismatch', 'dismatch', 'match') AS verdict, p.age, p.sex, p.tags
    FROM user_rules r JOIN profiles p ON p.user_id = r.user_id
    WHERE r.risktype IS NOT NULL AND r.status IN ('match', 'done', 'dismatch')
)
SELECT rule_id, guideline_id, risktype, verdict,
       (row_number() OVER (stratum ORDER BY md5(rule_id), rule_id))::INTEGER AS position,
       count(*) OVER stratum AS stratum_size, user_id, age, sex, tags
FROM decided
WINDOW stratum AS (PARTITION BY guideline_id, risktype, verdict)
QUALIFY position <= 20
