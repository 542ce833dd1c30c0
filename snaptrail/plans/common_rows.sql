WITH
-- @snapshots
SELECT * FROM cur WHERE programme_code IN (SELECT programme_code FROM prev)
