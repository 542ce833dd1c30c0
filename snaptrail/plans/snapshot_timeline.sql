WITH
-- @snapshots
, per_file AS (SELECT file_path, count(*) AS n FROM snapshot_rows GROUP BY file_path),
dated_files AS (
  SELECT n,
    TRY_CAST(printf('%04d-%s-%s',
      CASE WHEN length(regexp_extract(file_path, '([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)', 3)) = 2
           THEN 2000 + TRY_CAST(regexp_extract(file_path, '([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)', 3) AS INTEGER)
           ELSE TRY_CAST(regexp_extract(file_path, '([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)', 3) AS INTEGER) END,
      regexp_extract(file_path, '([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)', 2),
      regexp_extract(file_path, '([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)', 1)) AS DATE) AS snapshot_date,
    coalesce(TRY_CAST(NULLIF(regexp_extract(file_path, '__([0-9]{6})', 1), '') AS INTEGER), 0) AS version
  FROM per_file WHERE regexp_matches(file_path, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
)
SELECT snapshot_date, version, count(*) AS files, sum(n)::BIGINT AS raw_rows FROM dated_files WHERE snapshot_date IS NOT NULL GROUP BY 1, 2
