WITH
-- @snapshots
SELECT * EXCLUDE (from_end) FROM ranked WHERE from_end > 2
