SELECT * FROM location_lines
