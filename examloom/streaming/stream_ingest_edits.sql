-- Every edit once, with its day of arrival, its delay and whether it can be used.
SELECT DISTINCT edit_id, user_id, lastmodifiedon, make_timestamp(epoch_us(receivedon))::DATE AS received_day,
       floor((epoch_us(receivedon) - epoch_us(lastmodifiedon)) / 1e6)::BIGINT AS delay_seconds,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN lastmodifiedon IS NULL THEN 'no_time'
            WHEN user_id IN (SELECT user_id FROM profiles) THEN 'accepted' ELSE 'unknown_user' END AS outcome
FROM profile_edits
