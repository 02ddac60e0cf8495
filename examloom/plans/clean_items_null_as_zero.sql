-- The items that Clean deletes if missing ages and bounds count as zero.
SELECT * FROM (
    SELECT i.checkupitem_id, i.user_id, coalesce(p.age, 0) AS age, coalesce(i.startage, 0) AS startage,
           coalesce(i.endage, 0) AS endage, (i.startage > p.age OR i.endage < p.age) IS NOT TRUE AS only_by_nulls
    FROM checkup_items i LEFT JOIN profiles p ON p.user_id = i.user_id
    WHERE i.status <> '已选中'
)
WHERE startage > age OR endage < age
