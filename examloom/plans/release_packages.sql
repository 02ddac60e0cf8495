-- The packages after Release.
SELECT k.* REPLACE (
    CASE WHEN c.checkuppackage_id IS NULL THEN k.status
         WHEN c.matchedrules > c.generatedrules THEN 'inprocess' ELSE 'ready' END AS status,
    if(c.checkuppackage_id IS NULL, k.generatedtime, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS generatedtime
)
FROM checkup_packages k LEFT JOIN rule_counters c ON c.checkuppackage_id = k.checkuppackage_id
