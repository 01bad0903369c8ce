-- uses: sourced_hits, white_space
SELECT date,
    left(trim(h.source, blanks), 90) AS source,
    left(trim(h.medium, blanks), 90) AS medium,
    left(trim(if(h.campaign = '(not set)', '', h.campaign), blanks), 490) AS campaign,
    left(trim(if(h.keyword = '(not set)', '', h.keyword), blanks), 490) AS keyword,
    left(trim(if(h.ad_content = '(not set)', '', h.ad_content), blanks), 490) AS ad_content,
    left(trim(h.device, blanks), 90) AS device,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (list_contains(goal_ids, 12)) AS goal12_completions
FROM sourced_hits h, white_space
WHERE date <= DATE '2021-04-08'
GROUP BY date, h.source, h.medium, h.campaign, h.keyword, h.ad_content, h.device, blanks
