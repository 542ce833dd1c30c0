WITH
-- @snapshots
,
-- @ledgers
, merged AS (
  SELECT run_day AS run_date, programme_code, institution_code, institution_name, sector, department, municipality, programme_name, modality, credits, duration_periods, period_unit, CAST(tuition AS DECIMAL(18,2)) AS tuition, admission_frequency, registration_date, field_broad, field_narrow, field_detailed, knowledge_area, degree_level, status, division, 'ledger' AS origin, 0 AS seq, ledger_row, NULL::VARCHAR AS file_path, NULL::BIGINT AS row_no, NULL::BIGINT AS lookup_row
  FROM entries WHERE kind = 'added'
  UNION ALL
  SELECT run_date, programme_code, institution_code, institution_name, sector, department, municipality, programme_name, modality, credits, duration_periods, period_unit, tuition, admission_frequency, registration_date, field_broad, field_narrow, field_detailed, knowledge_area, degree_level, status, division, 'run', 1, NULL, file_path, row_no, lookup_row FROM enriched WHERE kind = 'added'
)
SELECT * EXCLUDE (seq, ledger_row, file_path, row_no, lookup_row, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY programme_code, run_date
    ORDER BY seq DESC, ledger_row DESC NULLS LAST, file_path DESC NULLS LAST, row_no DESC NULLS LAST, lookup_row DESC NULLS LAST) AS rn
  FROM merged
) WHERE rn = 1
