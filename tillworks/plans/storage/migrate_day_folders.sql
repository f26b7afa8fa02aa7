SELECT *, replace(dt, '-', '/') AS source_folder FROM purchases
