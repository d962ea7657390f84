-- uses: retention_long
-- reads feed_append_merge as clean_incidents
SELECT * FROM retention_long
