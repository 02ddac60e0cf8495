-- The dated versions of each profile's health fields.
WITH saves AS (
    SELECT *, row(height, weight, age, suffereddiseases, inheritdiseases, concerndiseases, tags) AS fields
    FROM profile_edits WHERE user_id IS NOT NULL AND lastmodifiedon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, lastmodifiedon ORDER BY edit_id DESC) = 1
), openings AS (
    SELECT * FROM saves QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY user_id ORDER BY lastmodifiedon)
)
SELECT user_id, (row_number() OVER timeline)::INTEGER AS version, edit_id, lastmodifiedon AS valid_from,
       lead(lastmodifiedon) OVER timeline AS valid_to,
       height, weight, age, suffereddiseases, inheritdiseases, concerndiseases, tags
FROM openings WINDOW timeline AS (PARTITION BY user_id ORDER BY lastmodifiedon)
