WITH
-- @snapshots
SELECT file_path, row_no, CAST(programme_code AS VARCHAR) || '-' || CAST(credits AS VARCHAR) AS fingerprint FROM cur
