-- uses: report_cells, feed_upsert_latest, erased_users
-- reads remaining_incidents as clean_incidents
SELECT * FROM report_cells
UNION ALL
SELECT 'store', 'all', 'rows', count(*) FROM clean_incidents
UNION ALL
SELECT 'requests', request_id::VARCHAR, 'incidents_removed',
       if(row_number() OVER (PARTITION BY user_id ORDER BY requested_on, request_id) = 1,
          (SELECT count(*) FROM feed_upsert_latest i WHERE i.user_id = r.user_id), 0)
FROM erased_users r
