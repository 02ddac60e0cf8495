-- Each ready package with its items nested in it.
SELECT k.checkuppackage_id, k.user_id, k.generatedtime, count(i.checkupitem_id) AS item_count,
       count(*) FILTER (i.status = '已选中') AS selected_count,
       coalesce(list(
           struct_pack(i.checkupitem_id, i.name, i.frequency, i.disease_name, i.risktype, i.status)
           ORDER BY i.checkupitem_id
       ) FILTER (i.checkupitem_id IS NOT NULL), []) AS entries
FROM checkup_packages k LEFT JOIN checkup_items i ON i.checkuppackage_id = k.checkuppackage_id
WHERE k.status = 'ready'
GROUP BY k.checkuppackage_id, k.user_id, k.generatedtime
