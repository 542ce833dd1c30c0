WITH
-- @snapshots
SELECT (SELECT d FROM cur_date) AS run_date, (SELECT d FROM prev_date) AS previous_date,
       (SELECT count(*) FROM cur) AS current_rows, (SELECT count(*) FROM prev) AS previous_rows,
       count(*) FILTER (WHERE kind = 'added') AS added,
       count(*) FILTER (WHERE kind = 'removed') AS removed,
       count(*) FILTER (WHERE kind = 'modified') AS modified
FROM changes
