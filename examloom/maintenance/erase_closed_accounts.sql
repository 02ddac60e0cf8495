-- Per owner without an account, the rows that each state table loses.
WITH owned (user_id, found_in) AS (
    SELECT user_id, 'profiles' FROM profiles
    UNION ALL SELECT user_id, 'rules' FROM user_rules
    UNION ALL SELECT user_id, 'items' FROM checkup_items
    UNION ALL SELECT if(user_id <> '', user_id, checkuppackage_id), 'packages' FROM checkup_packages
    UNION ALL SELECT checkuppackage_id, 'counters' FROM rule_counters
)
SELECT user_id,
       count(*) FILTER (found_in = 'profiles') AS profile_rows, count(*) FILTER (found_in = 'rules') AS rule_rows,
       count(*) FILTER (found_in = 'items') AS item_rows, count(*) FILTER (found_in = 'packages') AS package_rows,
       count(*) FILTER (found_in = 'counters') AS counter_rows
FROM owned WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
GROUP BY user_id
