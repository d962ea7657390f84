-- DuckDB's edit distance counts bytes, so each pair is first spelled in a one-byte alphabet.
-- uses: clean_incidents
WITH labels AS (
    SELECT column_name, lower(label) AS label, count(*) AS n
    FROM (
        UNPIVOT (SELECT category, assignment_group, location FROM clean_incidents)
        ON COLUMNS(*) INTO NAME column_name VALUE label
    )
    GROUP BY 1, 2
), pairs AS (
    SELECT column_name, a.label AS alias_label, t.label AS target_label,
           a.n AS alias_rows, t.n AS target_rows,
           array_to_string(list_distinct(string_split(a.label || t.label, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM labels a JOIN labels t USING (column_name)
    WHERE t.n >= 20 * a.n AND abs(length(a.label) - length(t.label)) <= 2
)
SELECT DISTINCT ON (column_name, alias_label) column_name, alias_label, target_label,
       levenshtein(translate(alias_label, letters, bytes), translate(target_label, letters, bytes))
           AS distance,
       alias_rows, target_rows
FROM pairs
WHERE distance <= 2
ORDER BY distance, target_rows DESC, target_label
