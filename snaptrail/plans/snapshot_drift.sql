WITH
-- @snapshots
, landed AS (
  SELECT c.snapshot_date, r.* EXCLUDE (file_path, row_no, from_end) FROM ranked r JOIN catalog c USING (file_path) WHERE c.chosen AND from_end > 2
),
cells AS (
  SELECT * FROM landed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
),
marked AS (
  SELECT snapshot_date, column_name,
    CASE WHEN regexp_replace(value, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> '' THEN value END AS value
  FROM cells
),
fresh AS (
  SELECT m.snapshot_date, m.column_name, count(DISTINCT m.value) AS new_values
  FROM marked m JOIN pairs p ON p.run_date = m.snapshot_date
  WHERE NOT EXISTS (SELECT 1 FROM marked o WHERE o.snapshot_date = p.previous_date AND o.column_name = m.column_name AND o.value = m.value)
  GROUP BY ALL
)
SELECT m.snapshot_date, m.column_name, count(*) AS rows, count(*) - count(m.value) AS missing, count(DISTINCT m.value) AS distinct_values,
  CASE WHEN m.snapshot_date > (SELECT min(snapshot_date) FROM catalog) THEN coalesce(any_value(f.new_values), 0) END AS new_values
FROM marked m LEFT JOIN fresh f ON f.snapshot_date = m.snapshot_date AND f.column_name = m.column_name
GROUP BY m.snapshot_date, m.column_name
