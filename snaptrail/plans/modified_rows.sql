WITH
-- @snapshots
SELECT institution_code, institution_name, sector, department, municipality, programme_code, programme_name, modality, credits, duration_periods, period_unit, tuition, admission_frequency, registration_date, field_broad, field_narrow, field_detailed, knowledge_area, degree_level, modality_prev, credits_prev, tuition_prev, municipality_prev, degree_level_prev FROM modified_all WHERE run_date = (SELECT d FROM cur_date)
