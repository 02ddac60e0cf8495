-- Per profile field, how often it is missing, at its default or implausible.
WITH lists (field, typed) AS (
    SELECT 'suffereddiseases', suffereddiseases FROM profiles
    UNION ALL SELECT 'inheritdiseases', inheritdiseases FROM profiles
    UNION ALL SELECT 'concerndiseases', concerndiseases FROM profiles
), judged (field, missing, at_default, bad) AS (
    SELECT 'age', age IS NULL, age = 0, age NOT BETWEEN 1 AND 120 FROM profiles
    UNION ALL SELECT 'height', height IS NULL, height = 170, height NOT BETWEEN 100 AND 250 FROM profiles
    UNION ALL SELECT 'weight', weight IS NULL, weight = 65, weight NOT BETWEEN 20 AND 300 FROM profiles
    UNION ALL SELECT 'sex', sex IS NULL, sex = '', sex NOT IN ('F', 'M', 'f', 'm', '女', '男') FROM profiles
    UNION ALL
    SELECT field, typed IS NULL, typed = '', NOT list_has_all(
        (SELECT list_append(list(lower(disease_id)), '') FROM diseases),
        [lower(trim(piece, ' ')) FOR piece IN regexp_split_to_array(typed, '[,，]')]
    ) FROM lists
), fields (field) AS (
    VALUES ('age'), ('height'), ('weight'), ('sex'), ('suffereddiseases'), ('inheritdiseases'), ('concerndiseases')
)
SELECT field, count(missing) AS profile_count, count(*) FILTER (missing) AS null_count,
       count(*) FILTER (at_default) AS default_count, count(*) FILTER (bad AND NOT at_default) AS bad_count
FROM fields LEFT JOIN judged USING (field) GROUP BY field
