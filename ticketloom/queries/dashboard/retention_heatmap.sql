-- uses: retention_long
WITH placed AS (
    SELECT *,
           if(retention_pct <= 50, [215, 48, 39], [26, 152, 80]) AS outer_rgb,
           [254, 224, 139] AS middle_rgb,
           abs(round(retention_pct * 10) - 500) AS away
    FROM retention_long
    WHERE retention_pct IS NOT NULL
)
SELECT cohort_month, months_since_onboard, retention_pct,
       '#' || array_to_string([
           printf('%02X', round((outer_rgb[i] * away + middle_rgb[i] * (500 - away)) / 500)::INT)
           FOR i IN [1, 2, 3]
       ], '') AS color
FROM placed
