SELECT file_path, row_no, TRY_CAST(regexp_extract(t, '^([0-9]+)', 1) AS BIGINT) AS programme_code
FROM (SELECT file_path, row_no, regexp_replace(programme_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM snapshot_rows)
WHERE regexp_matches(t, '^[0-9]+(\.[0-9]+)?$') AND TRY_CAST(regexp_extract(t, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL
