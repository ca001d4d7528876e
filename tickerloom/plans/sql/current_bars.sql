SELECT * EXCLUDE (fetched_at) FROM winning_deliveries
