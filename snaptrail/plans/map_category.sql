SELECT ledger_row,
  CASE WHEN sector IS NULL OR sector = '' THEN '' WHEN sector = 'Oficial' THEN 'b-oficial' ELSE 'b-privado' END AS sector_class,
  CASE WHEN degree_level IS NULL THEN NULL WHEN degree_level = '' THEN ''
       WHEN degree_level = 'Maestría' THEN 'b-maestria' WHEN degree_level = 'Doctorado' THEN 'b-doctorado'
       WHEN degree_level = 'Especialización universitaria' THEN 'b-esp-univ'
       WHEN degree_level = 'Especialización médico quirúrgica' THEN 'b-esp-med'
       WHEN degree_level = 'Especialización tecnológica' THEN 'b-esp-tec' ELSE 'b-esp-univ' END AS level_class
FROM ledger_entries
