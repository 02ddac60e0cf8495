-- The five exams that most users of each sex and age band selected.
WITH offers AS (
    SELECT CASE WHEN p.sex IN ('F', 'f', '女') THEN 'F' WHEN p.sex IN ('M', 'm', '男') THEN 'M' ELSE 'unknown' END
               AS sex_group,
           if(p.age BETWEEN 1 AND 120, (p.age // 10 * 10)::VARCHAR, 'unknown') AS age_band, i.name,
           count(DISTINCT i.user_id) AS offered_users,
           count(DISTINCT i.user_id) FILTER (i.status = '已选中') AS selected_users
    FROM checkup_items i JOIN profiles p ON p.user_id = i.user_id
    WHERE i.name IS NOT NULL GROUP BY ALL
)
SELECT sex_group, age_band,
       (row_number() OVER (PARTITION BY sex_group, age_band ORDER BY selected_users DESC, name))::INTEGER AS position,
       name, offered_users, selected_users, selected_users / offered_users AS uptake
FROM offers WHERE selected_users > 0 QUALIFY position <= 5
