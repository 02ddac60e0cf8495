-- How every item is filed once counted users' items are attached to their package.
SELECT checkupitem_id, user_id, if(counted, user_id, i.checkuppackage_id) AS checkuppackage_id,
       if(counted, 'done', i.sysflag) AS sysflag, status, revision,
       counted AND (i.checkuppackage_id IS DISTINCT FROM user_id OR i.sysflag IS DISTINCT FROM 'done') AS altered
FROM (SELECT *, (user_id IN (SELECT checkuppackage_id FROM rule_counters)) IS TRUE AS counted FROM checkup_items) i
