-- uses: current_report_rows, white_space
WITH named AS (
    SELECT *, texts['ga:campaign'] AS c, texts['ga:keyword'] AS k, texts['ga:adContent'] AS a
    FROM current_report_rows
    WHERE report_name = 'traffic_sources' AND date IS NOT NULL
)
SELECT date, view_name,
    left(trim(texts['ga:source'], blanks), 90) AS source,
    left(trim(texts['ga:medium'], blanks), 90) AS medium,
    left(trim(if(c = '(not set)', '', c), blanks), 490) AS campaign,
    left(trim(if(k = '(not set)', '', k), blanks), 490) AS keyword,
    left(trim(if(a = '(not set)', '', a), blanks), 490) AS ad_content,
    left(trim(texts['ga:deviceCategory'], blanks), 90) AS device,
    texts['ga:operatingSystem'] AS os, counts['ga:users'] AS users,
    counts['ga:sessions'] AS sessions, counts['ga:goal12Completions'] AS goal12_completions
FROM named, white_space
