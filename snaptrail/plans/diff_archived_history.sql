WITH
-- @snapshots
SELECT * FROM changes_all
