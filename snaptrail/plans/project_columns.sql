SELECT ledger_row, run_date, programme_code, programme_name, institution_name, degree_level, sector, modality, department, municipality, credits, tuition, period_unit, registration_date, field_broad, division FROM ledger_entries
