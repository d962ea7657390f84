-- The feed without its repeated deliveries.
SELECT DISTINCT * FROM incident_feed
