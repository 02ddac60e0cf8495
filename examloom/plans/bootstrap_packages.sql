-- The packages after accounts without one got a blank one.
SELECT * FROM checkup_packages
UNION ALL
SELECT user_id, user_id, 'pending', 'inprocess', NULL, 0, NULL, TIMESTAMPTZ '2024-02-01 00:00:00+00'
FROM app_users
WHERE user_id NOT IN (SELECT user_id FROM checkup_packages)
  AND user_id NOT IN (SELECT checkuppackage_id FROM checkup_packages)
