WITH
-- @snapshots
SELECT file_path, row_no,
       CASE WHEN from_end <= 2 THEN 'footer' ELSE 'bad_key' END AS reason,
       programme_code AS raw_code
FROM (SELECT r.*, regexp_replace(programme_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_code FROM ranked r)
WHERE from_end <= 2
   OR NOT coalesce(regexp_matches(t_code, '^[0-9]+(\.[0-9]+)?$'), false)
   OR TRY_CAST(regexp_extract(t_code, '^([0-9]+)', 1) AS BIGINT) IS NULL
