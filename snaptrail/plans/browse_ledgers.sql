WITH
-- @ledgers
, shown AS (
  SELECT kind AS ledger, ledger_row, run_day, programme_code, programme_name, tuition, sector, NULL AS description,
    concat_ws(' ', strftime(run_day, '%Y-%m-%d'), programme_name, institution_name, degree_level, department, municipality, field_broad, division) AS text
  FROM entries
  UNION ALL
  SELECT 'modified', ledger_row, run_day, programme_code, programme_name, tuition, sector, description,
    concat_ws(' ', description, programme_name, institution_name, degree_level, department, division)
  FROM mods
),
found AS (
  SELECT *, CASE WHEN NOT isnan(tuition) THEN tuition END AS amount FROM shown
  WHERE run_day = DATE '2024-01-17' AND sector = 'Privado' AND contains(lower(text), 'maestría')
    AND (ledger <> 'modified' OR starts_with(description, 'tuition'))
)
SELECT ledger, ledger_row, run_day AS run_date, programme_code, programme_name, tuition,
  row_number() OVER (PARTITION BY ledger ORDER BY amount DESC NULLS LAST, ledger_row) AS position
FROM found
