-- uses: local_hits, expand_cart_payloads, white_space
WITH paced AS (
    SELECT user_id, account_id,
        view_name || '/' || nullif(lower(trim(os, blanks)), '(not set)') AS platform,
        count(*) OVER (PARTITION BY user_id, date_trunc('minute', ts)) AS in_minute,
        count(*) OVER (PARTITION BY user_id, date) AS in_day,
        count(DISTINCT date_trunc('hour', ts)) OVER (PARTITION BY user_id, date) AS hours
    FROM local_hits LEFT JOIN expand_cart_payloads USING (hit_id), white_space
)
SELECT user_id, count(*) AS hits, max(in_minute) AS hits_per_minute, max(in_day) AS hits_per_day,
    max(hours) AS hours_per_day, count(DISTINCT platform) AS platforms,
    count(DISTINCT account_id) AS accounts,
    concat_ws(',',
        if(hits_per_minute > 30, 'hits_per_minute', NULL),
        if(hits_per_day > 150, 'hits_per_day', NULL),
        if(hours_per_day > 14, 'hours_per_day', NULL),
        if(platforms > 6, 'platforms', NULL),
        if(accounts > 20, 'accounts', NULL)) AS reasons,
    reasons != '' AS is_automated
FROM paced
GROUP BY user_id
