-- The packages after changed users were reset, with the items that each of those users lost.
WITH changed AS (
    SELECT p.user_id, count(i.checkupitem_id) AS purged, count(*) FILTER (i.status = '已选中') AS selected
    FROM profiles p LEFT JOIN checkup_items i ON i.user_id = p.user_id
    WHERE p.lastmodifiedon > p.lastevaluatedon
    GROUP BY p.user_id
)
SELECT k.* REPLACE (if(c.user_id IS NULL, k.status, 'pending') AS status),
       coalesce(c.purged, 0) AS purged_items, coalesce(c.selected, 0) AS purged_selected
FROM checkup_packages k LEFT JOIN changed c ON c.user_id = k.checkuppackage_id
UNION ALL
SELECT user_id, user_id, 'pending', NULL, 'robot', NULL, TIMESTAMPTZ '2024-02-01 00:00:00+00', NULL, purged, selected
FROM changed WHERE user_id NOT IN (SELECT checkuppackage_id FROM checkup_packages)
