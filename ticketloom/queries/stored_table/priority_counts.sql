SELECT priority, count(*) AS cnt FROM incidents_raw GROUP BY 1
