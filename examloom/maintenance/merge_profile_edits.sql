-- The profiles' health fields after each user's newest edit was merged.
WITH winners AS (
    SELECT * FROM profile_edits WHERE user_id IS NOT NULL AND lastmodifiedon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY lastmodifiedon DESC, edit_id DESC) = 1
), applied AS (
    SELECT w.user_id, if(p.user_id IS NULL, 'inserted', 'updated') AS action, p.sex, w.height, w.weight, w.age,
           w.suffereddiseases, w.inheritdiseases, w.concerndiseases, w.tags, w.lastmodifiedon,
           coalesce(p.lastevaluatedon, TIMESTAMPTZ '1980-01-01 00:00:00+00') AS lastevaluatedon
    FROM winners w LEFT JOIN profiles p ON p.user_id = w.user_id
    WHERE p.user_id IS NULL OR w.lastmodifiedon > p.lastmodifiedon
)
SELECT *, lastmodifiedon > lastevaluatedon AS changed
FROM (
    SELECT * FROM applied
    UNION ALL
    SELECT user_id, 'kept', sex, height, weight, age, suffereddiseases, inheritdiseases, concerndiseases, tags,
           lastmodifiedon, lastevaluatedon
    FROM profiles WHERE user_id NOT IN (SELECT user_id FROM applied)
)
