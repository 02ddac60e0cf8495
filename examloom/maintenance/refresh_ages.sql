-- The profiles whose stored age differs from the one that their birthday gives.
WITH dated AS (
    SELECT *, try_strptime(translate(trim(birthday, ' '), '-/', ''), '%Y%m%d')::DATE AS born
    FROM profiles
    WHERE regexp_full_match(trim(birthday, ' '), '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8}')
), aged AS (
    SELECT *, ((20240201 - strftime(born, '%Y%m%d')::INTEGER) // 10000)::INTEGER AS true_age,
           greatest(lastmodifiedon, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS marker
    FROM dated WHERE born BETWEEN DATE '1900-01-01' AND DATE '2024-02-01'
)
SELECT user_id, a.age AS old_age, true_age AS age, marker AS lastmodifiedon,
       marker > lastevaluatedon AND a.lastmodifiedon <= lastevaluatedon AS newly_changed
FROM aged a WHERE a.age IS DISTINCT FROM true_age
