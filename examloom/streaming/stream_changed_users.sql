-- Each user's newest edit among those that are later than the stored profile and its evaluation.
SELECT e.user_id, e.user_id AS checkuppackage_id, e.edit_id, e.lastmodifiedon, e.height, e.weight, e.age,
       e.suffereddiseases, e.inheritdiseases, e.concerndiseases, e.tags
FROM profile_edits e JOIN profiles p ON p.user_id = e.user_id
WHERE e.lastmodifiedon > p.lastmodifiedon AND e.lastmodifiedon > p.lastevaluatedon
QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY e.lastmodifiedon DESC, e.edit_id DESC) = 1
