WITH
-- @snapshots
, days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM catalog)),
states AS (SELECT f.*, d.n FROM firsts f JOIN days d USING (snapshot_date)),
starts AS (
  SELECT s.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM states e WHERE e.programme_code = s.programme_code AND e.n < s.n) THEN 'first'
    WHEN NOT EXISTS (SELECT 1 FROM states e WHERE e.programme_code = s.programme_code AND e.n = s.n - 1) THEN 'returned'
    WHEN EXISTS (SELECT 1 FROM modified_all m WHERE m.programme_code = s.programme_code AND m.run_date = s.snapshot_date) THEN 'modified'
  END AS started_by
  FROM states s
),
numbered AS (SELECT *, count(started_by) OVER (PARTITION BY programme_code ORDER BY n) AS version FROM starts),
spans AS (SELECT programme_code, version, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to FROM numbered GROUP BY ALL)
SELECT p.programme_code, p.version, p.valid_from, p.valid_to, p.valid_to = (SELECT d FROM cur_date) AS is_current, n.started_by,
  n.programme_name, n.modality, n.credits, n.tuition, n.municipality, n.degree_level
FROM spans p JOIN numbered n ON n.programme_code = p.programme_code AND n.snapshot_date = p.valid_from
