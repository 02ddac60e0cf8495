-- The blank packages that changed users with an account get.
SELECT user_id AS checkuppackage_id, user_id, 'pending' AS status, 'inprocess' AS sysflag, NULL::VARCHAR AS createby,
       0 AS revision, NULL::TIMESTAMPTZ AS createon, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS generatedtime
FROM profiles
WHERE lastmodifiedon > lastevaluatedon
  AND user_id IN (SELECT user_id FROM app_users)
  AND user_id NOT IN (SELECT checkuppackage_id FROM checkup_packages)
