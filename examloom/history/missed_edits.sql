-- The edits that arrived after their user's last evaluation but are stamped at or before it.
SELECT DISTINCT e.edit_id, e.user_id, e.receivedon, e.lastmodifiedon,
       e.lastmodifiedon > p.lastmodifiedon AS newer_than_profile,
       [field FOR field IN [
           if(e.age IS DISTINCT FROM p.age, 'age', NULL),
           if(e.concerndiseases IS DISTINCT FROM p.concerndiseases, 'concerndiseases', NULL),
           if(e.height IS DISTINCT FROM p.height, 'height', NULL),
           if(e.inheritdiseases IS DISTINCT FROM p.inheritdiseases, 'inheritdiseases', NULL),
           if(e.suffereddiseases IS DISTINCT FROM p.suffereddiseases, 'suffereddiseases', NULL),
           if(e.tags IS DISTINCT FROM p.tags, 'tags', NULL),
           if(e.weight IS DISTINCT FROM p.weight, 'weight', NULL)
       ] IF field IS NOT NULL] AS differing_fields
FROM profile_edits e JOIN profiles p ON p.user_id = e.user_id
WHERE e.receivedon > p.lastevaluatedon AND e.lastmodifiedon <= p.lastevaluatedon
