WITH
-- @snapshots
SELECT * FROM cur WHERE programme_code NOT IN (SELECT programme_code FROM prev)
