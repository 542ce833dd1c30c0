WITH
-- @snapshots
, flagged AS (
  SELECT r.file_path, r.from_end,
    regexp_replace(r.programme_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_code
  FROM ranked r
),
reasons AS (
  SELECT file_path, CASE WHEN from_end <= 2 THEN 'footer' ELSE 'bad_key' END AS reason
  FROM flagged
  WHERE from_end <= 2
     OR NOT coalesce(regexp_matches(t_code, '^[0-9]+(\.[0-9]+)?$'), false)
     OR TRY_CAST(regexp_extract(t_code, '^([0-9]+)', 1) AS BIGINT) IS NULL
)
SELECT c.snapshot_date, c.version, r.reason, count(*) AS rows
FROM reasons r JOIN catalog c USING (file_path)
GROUP BY c.snapshot_date, c.version, r.reason
