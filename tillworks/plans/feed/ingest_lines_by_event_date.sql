SELECT coalesce(replace(dt, '-', '/'), 'quarantine') AS folder, line FROM feed
