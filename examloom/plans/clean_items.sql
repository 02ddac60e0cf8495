-- The items that survive Clean.
SELECT i.*
FROM checkup_items i LEFT JOIN profiles p ON p.user_id = i.user_id
WHERE (i.status <> '已选中' AND (i.startage > p.age OR i.endage < p.age)) IS NOT TRUE
