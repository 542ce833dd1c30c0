WITH
-- @snapshots
SELECT c.institution_code, c.institution_name, c.sector, c.department, c.municipality, c.programme_code, c.programme_name, c.modality, c.credits, c.duration_periods, c.period_unit, c.tuition, c.admission_frequency, c.registration_date, c.field_broad, c.field_narrow, c.field_detailed, c.knowledge_area, c.degree_level, p.institution_code AS institution_code_prev, p.institution_name AS institution_name_prev, p.sector AS sector_prev, p.department AS department_prev, p.municipality AS municipality_prev, p.programme_name AS programme_name_prev, p.modality AS modality_prev, p.credits AS credits_prev, p.duration_periods AS duration_periods_prev, p.period_unit AS period_unit_prev, p.tuition AS tuition_prev, p.admission_frequency AS admission_frequency_prev, p.registration_date AS registration_date_prev, p.field_broad AS field_broad_prev, p.field_narrow AS field_narrow_prev, p.field_detailed AS field_detailed_prev, p.knowledge_area AS knowledge_area_prev, p.degree_level AS degree_level_prev
FROM firsts c JOIN firsts p ON p.programme_code = c.programme_code
WHERE c.snapshot_date = (SELECT d FROM cur_date) AND p.snapshot_date = (SELECT d FROM prev_date)
