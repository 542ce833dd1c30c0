WITH
-- @ledgers
, rows AS (
  SELECT kind AS ledger, degree_level, sector, division, department, run_day, modality, NULL AS changed_field FROM entries
  UNION ALL
  SELECT 'modified', m.degree_level, m.sector, m.division, m.department, m.run_day, NULL, f.field FROM mods m JOIN first_fields f USING (ledger_row)
),
options AS (
  UNPIVOT (SELECT ledger, degree_level, sector, division, department, modality, changed_field,
             coalesce(strftime(run_day, '%Y-%m-%d'), '') AS run_date FROM rows)
  ON COLUMNS(* EXCLUDE (ledger)) INTO NAME facet VALUE value
)
SELECT ledger, facet, value, row_number() OVER (PARTITION BY ledger, facet
  ORDER BY CASE WHEN facet <> 'run_date' THEN value END, value DESC) AS position
FROM (SELECT DISTINCT * FROM options)
