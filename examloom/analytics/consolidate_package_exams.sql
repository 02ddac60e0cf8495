-- One line per user and exam, led by the item with the shortest interval.
WITH items AS (
    SELECT *, CASE WHEN regexp_full_match(frequency, 'every [1-9]\d{0,2} (month|year)s?')
                   THEN split_part(frequency, ' ', 2)::INTEGER * if(frequency LIKE '%year%', 12, 1) END AS months_apart
    FROM checkup_items WHERE user_id IS NOT NULL AND name IS NOT NULL
)
SELECT user_id, name, count(*) AS item_count, count(*) FILTER (risktype = 'high') > 0 AS high_risk,
       count(*) FILTER (status = '已选中') > 0 AS selected, min(months_apart) AS interval_months,
       first(checkupitem_id ORDER BY months_apart NULLS LAST, checkupitem_id) AS lead_item_id,
       coalesce(list_sort(list(DISTINCT disease_name) FILTER (disease_name <> '')), []) AS disease_names
FROM items GROUP BY user_id, name
