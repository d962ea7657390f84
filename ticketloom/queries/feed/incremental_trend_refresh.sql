-- uses: monthly_trend
-- reads feed_upsert_latest as clean_incidents
SELECT * FROM monthly_trend
