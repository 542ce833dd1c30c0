WITH
-- @snapshots
SELECT * FROM prev WHERE programme_code NOT IN (SELECT programme_code FROM cur)
