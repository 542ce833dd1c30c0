WITH
-- @ledgers
SELECT run_day AS run_date, count(*) AS rows FROM entries WHERE kind = 'added' GROUP BY run_day
