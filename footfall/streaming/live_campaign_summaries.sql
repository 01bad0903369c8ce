-- uses: latest_campaign_summaries
SELECT * FROM latest_campaign_summaries
