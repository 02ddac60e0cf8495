-- The stored items after Generate.
WITH arrivals AS (
    SELECT md5(r.user_id || '-' || s.examsolution_id) AS checkupitem_id,
           md5(r.rule_id || s.examsolution_id || coalesce(s.subgroup, '')) AS subgroup,
           e.name, s.features, f.name AS frequency, 'ready' AS status, r.originate, r.description,
           TIMESTAMPTZ '2024-02-01 00:00:00+00' AS generatedtime, 'robot' AS worker,
           (count(*) OVER (PARTITION BY r.user_id, s.examsolution_id))::INTEGER AS revision,
           'pending' AS sysflag, NULL::VARCHAR AS checkuppackage_id, r.user_id, r.concernedfactors, r.disease_name,
           r.risktype, s.examsolution_id AS solution_id, r.riskdefine, s.startage, s.endage
    FROM user_rules r
    JOIN exam_solutions s ON s.examguideline_id = r.guideline_id AND s.risktype = r.risktype
    LEFT JOIN exam_items e ON e.examitem_id = s.examitem_id
    LEFT JOIN exam_frequencies f ON f.examfrequency_id = s.examfrequency_id
    WHERE r.sysflag = 'toGenerate' AND r.status = 'match'
    QUALIFY row_number() OVER (PARTITION BY r.user_id, s.examsolution_id ORDER BY r.rule_id) = 1
)
SELECT i.* REPLACE (i.revision + coalesce(a.revision, 0) AS revision, coalesce(a.sysflag, i.sysflag) AS sysflag)
FROM checkup_items i LEFT JOIN arrivals a ON a.checkupitem_id = i.checkupitem_id
UNION ALL
SELECT * FROM arrivals WHERE checkupitem_id NOT IN (SELECT checkupitem_id FROM checkup_items)
