-- The feed's volume, redelivery and lateness per hour of arrival.
SELECT to_timestamp(floor(epoch(receivedon) / 3600) * 3600) AS hour_start, count(*) AS delivery_count,
       count(DISTINCT edit_id) AS edit_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT edit_id) FILTER (epoch_us(receivedon) - epoch_us(lastmodifiedon) > 3600000000) AS late_count,
       count(DISTINCT user_id) * 2 * (SELECT count(*) FROM guidelines WHERE status = '已发布') AS rule_evaluations
FROM profile_edits GROUP BY hour_start
