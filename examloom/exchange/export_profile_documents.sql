-- Each profile with a real birth date and sets in place of comma lists.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(birthday, ' '), '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8}')
                THEN try_strptime(translate(trim(birthday, ' '), '-/', ''), '%Y%m%d')::DATE END AS born,
           [list_sort(list_distinct([
                nullif(lower(trim(piece, ' ')), '') FOR piece IN regexp_split_to_array(coalesce(listed, ''), '[,，]')
            ])) FOR listed IN [suffereddiseases, inheritdiseases, concerndiseases, tags]] AS entries
    FROM profiles
)
SELECT user_id, if(year(born) >= 1900, born, NULL) AS birthday, sex, height, weight, entries[1] AS diseases_history,
       entries[2] AS diseases_inherited, entries[3] AS diseases_concerned, entries[4] AS tags,
       lastmodifiedon, lastevaluatedon
FROM typed
