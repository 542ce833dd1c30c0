WITH
-- @snapshots
, fp_cur AS (SELECT *, CAST(programme_code AS VARCHAR) || '-' || CAST(credits AS VARCHAR) AS fp FROM cur),
fp_prev AS (SELECT *, CAST(programme_code AS VARCHAR) || '-' || CAST(credits AS VARCHAR) AS fp FROM prev),
fp_new AS (SELECT * FROM fp_cur WHERE fp NOT IN (SELECT fp FROM fp_prev)),
fp_gone AS (SELECT * FROM fp_prev WHERE fp NOT IN (SELECT fp FROM fp_cur)),
gone_mod AS (SELECT * FROM fp_gone WHERE programme_code IN (SELECT programme_code FROM fp_new)),
mod_codes AS (SELECT DISTINCT programme_code FROM gone_mod),
fp_diff AS (
  SELECT 'added' AS kind, file_path, row_no, institution_code, institution_name, sector, department, municipality, programme_code, programme_name, modality, credits, duration_periods, period_unit, tuition, admission_frequency, registration_date, field_broad, field_narrow, field_detailed, knowledge_area, degree_level, NULL::INTEGER AS credits_new, NULL::INTEGER AS credits_old
  FROM fp_new WHERE programme_code NOT IN (SELECT programme_code FROM mod_codes)
  UNION ALL
  SELECT 'removed', file_path, row_no, institution_code, institution_name, sector, department, municipality, programme_code, programme_name, modality, credits, duration_periods, period_unit, tuition, admission_frequency, registration_date, field_broad, field_narrow, field_detailed, knowledge_area, degree_level, NULL, NULL
  FROM fp_gone WHERE programme_code NOT IN (SELECT programme_code FROM mod_codes)
  UNION ALL
  SELECT 'modified', g.file_path, g.row_no, g.institution_code, g.institution_name, g.sector, g.department, g.municipality, g.programme_code, g.programme_name, g.modality, g.credits, g.duration_periods, g.period_unit, g.tuition, g.admission_frequency, g.registration_date, g.field_broad, g.field_narrow, g.field_detailed, g.knowledge_area, g.degree_level, c.credits, p.credits
  FROM gone_mod g JOIN cur c ON c.programme_code = g.programme_code JOIN prev p ON p.programme_code = g.programme_code
)
SELECT * FROM fp_diff
