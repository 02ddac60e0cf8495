-- Every problem of a guideline or solution, with the stored rows and users that the entry has reached.
WITH guideline_problems (problem, entry_id) AS (
    SELECT 'unknown_disease', examguideline_id FROM guidelines ANTI JOIN diseases USING (disease_id)
    UNION ALL
    SELECT 'no_high_solution', examguideline_id
    FROM guidelines ANTI JOIN (FROM exam_solutions WHERE risktype = 'high') USING (examguideline_id)
    WHERE highriskexpression IS NOT NULL
    UNION ALL
    SELECT 'no_low_solution', examguideline_id
    FROM guidelines ANTI JOIN (FROM exam_solutions WHERE risktype = 'low') USING (examguideline_id)
    WHERE lowriskexpression IS NOT NULL
), solution_problems (problem, entry_id) AS (
    SELECT 'unknown_guideline', examsolution_id FROM exam_solutions ANTI JOIN guidelines USING (examguideline_id)
    UNION ALL
    SELECT 'unknown_exam', examsolution_id FROM exam_solutions ANTI JOIN exam_items USING (examitem_id)
    UNION ALL
    SELECT 'unknown_frequency', examsolution_id FROM exam_solutions ANTI JOIN exam_frequencies USING (examfrequency_id)
    UNION ALL
    SELECT 'bad_risktype', examsolution_id FROM exam_solutions WHERE coalesce(risktype, '') NOT IN ('high', 'low')
    UNION ALL
    SELECT 'reversed_ages', examsolution_id FROM exam_solutions WHERE startage > endage
)
SELECT problem, entry_id, count(rule_id) AS affected_rows, count(DISTINCT user_id) AS affected_users
FROM guideline_problems LEFT JOIN user_rules ON guideline_id = entry_id GROUP BY problem, entry_id
UNION ALL
SELECT problem, entry_id, count(checkupitem_id), count(DISTINCT user_id)
FROM solution_problems LEFT JOIN checkup_items ON solution_id = entry_id GROUP BY problem, entry_id
