WITH
-- @snapshots
SELECT c.snapshot_date, c.version, c.chosen, n.* FROM norm n JOIN catalog c USING (file_path)
