SELECT DISTINCT * FROM status_updates
