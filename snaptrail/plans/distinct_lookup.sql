SELECT DISTINCT detailed_field, division FROM field_divisions
