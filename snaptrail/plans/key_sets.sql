WITH
-- @snapshots
SELECT programme_code,
       CASE WHEN bool_or(in_cur) AND bool_or(in_prev) THEN 'common' WHEN bool_or(in_cur) THEN 'added' ELSE 'removed' END AS side
FROM (SELECT programme_code, true AS in_cur, false AS in_prev FROM cur
      UNION ALL SELECT programme_code, false, true FROM prev)
GROUP BY programme_code
