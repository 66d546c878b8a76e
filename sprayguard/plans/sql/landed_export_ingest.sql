SELECT f.file_id, f.path, f.ctime, f.farm_id, l.row_no, l.datum, l.anlage, l.mittel, l.grund, l.menge, l.einheit, l.bemerkung
FROM export_files f JOIN spray_log l ON l.file_id = f.file_id
WHERE ends_with(f.path, '.xlsx')
