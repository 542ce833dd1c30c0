WITH
-- @snapshots
SELECT c.field_detailed, count(*) AS current_rows,
  (SELECT count(*) FROM lookup_pairs lp WHERE lp.detailed_field IS NOT DISTINCT FROM c.field_detailed) AS pair_count
FROM cur c GROUP BY c.field_detailed
