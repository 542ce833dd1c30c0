SELECT file_path, row_no,
  CASE WHEN regexp_matches(t, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE) END AS tuition_value
FROM (SELECT file_path, row_no, regexp_replace(replace(tuition, ',', ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM snapshot_rows)
