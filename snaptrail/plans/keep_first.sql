WITH
-- @snapshots
SELECT * FROM first_cur
