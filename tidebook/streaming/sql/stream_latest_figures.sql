SELECT * EXCLUDE (measure, received_at) FROM winning_revisions
