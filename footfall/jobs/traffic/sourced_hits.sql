-- Every hit with the traffic source of its session, missing values spelled out.
-- uses: session_hits, session_entry
SELECT h.* REPLACE (
    coalesce(s.source, '(not set)') AS source,
    coalesce(s.medium, '(not set)') AS medium,
    coalesce(s.campaign, '(not set)') AS campaign,
    coalesce(s.keyword, '(not set)') AS keyword,
    coalesce(s.ad_content, '(not set)') AS ad_content,
    coalesce(h.device, '(not set)') AS device,
    coalesce(h.os, '(not set)') AS os
)
FROM session_hits h JOIN session_entry s ON s.session_id = h.session_id
