-- The items that the waiting matches lead to, once they are upserted.
WITH arriving AS (
    SELECT md5(r.user_id || '-' || s.examsolution_id) AS checkupitem_id, r.user_id, s.examsolution_id AS solution_id,
           e.name, f.name AS frequency, count(*) AS arrivals
    FROM user_rules r
    JOIN exam_solutions s ON s.examguideline_id = r.guideline_id AND s.risktype = r.risktype
    LEFT JOIN exam_items e ON e.examitem_id = s.examitem_id
    LEFT JOIN exam_frequencies f ON f.examfrequency_id = s.examfrequency_id
    WHERE r.sysflag = 'toGenerate' AND r.status = 'match'
    GROUP BY ALL
)
SELECT i.checkupitem_id, i.user_id, i.solution_id, i.name, i.frequency, i.status, 'pending' AS sysflag,
       (i.revision + a.arrivals)::INTEGER AS revision, a.arrivals, false AS inserted
FROM arriving a JOIN checkup_items i ON i.checkupitem_id = a.checkupitem_id
UNION ALL
SELECT checkupitem_id, user_id, solution_id, name, frequency, 'ready', 'pending', arrivals::INTEGER, arrivals, true
FROM arriving ANTI JOIN checkup_items USING (checkupitem_id)
