WITH sent AS ($writes)
SELECT * EXCLUDE (timed, received_at) FROM ($winning_writes)
