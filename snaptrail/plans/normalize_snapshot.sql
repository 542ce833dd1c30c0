WITH
-- @snapshots
SELECT * FROM norm
