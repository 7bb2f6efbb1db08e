SELECT * EXCLUDE (sent_at) FROM ($summaries)
