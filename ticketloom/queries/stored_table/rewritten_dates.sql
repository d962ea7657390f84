-- Each raw row's date texts in ISO order, and the times of those that are readable.
WITH texts AS (
    SELECT ingest_seq,
           CASE
               WHEN o SIMILAR TO '(?s).{4}-..-.. ..:..:..' THEN o
               WHEN o SIMILAR TO '(?s)../../.{4} ..:..'
                   THEN format('{}-{}-{} {}:00', o[7:10], o[4:5], o[1:2], o[12:])
               WHEN o SIMILAR TO '(?s)..-..-.{4}' THEN format('{}-{} 00:00:00', o[7:10], o[1:5])
               WHEN o SIMILAR TO '(?s).{4}/../.. ..:..'
                   THEN format('{}-{}-{}:00', o[1:4], o[6:7], o[9:])
               WHEN o SIMILAR TO '(?s).{4}-..-..' THEN format('{} 00:00:00', o)
           END AS opened_at,
           if(r SIMILAR TO ' *(NULL|null|N/A|n/a)? *', NULL,
              regexp_replace(r, '(?s)^(..)-(..)-(.{4}) (..:..)$', '\3-\2-\1 \4:00')) AS resolved_at
    FROM (SELECT ingest_seq, opened_at AS o, resolved_at AS r FROM incidents_raw)
), readable AS (
    SELECT text,
           try_strptime(replace(rtrim(text), 'T', ' '),
                        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS parsed
    FROM (SELECT opened_at AS text FROM texts UNION SELECT resolved_at FROM texts)
    WHERE text SIMILAR TO '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)? *' AND text NOT LIKE '0000%'
)
SELECT texts.*, o.parsed AS opened_time, r.parsed AS resolved_time
FROM texts
LEFT JOIN readable o ON o.text = opened_at
LEFT JOIN readable r ON r.text = resolved_at
