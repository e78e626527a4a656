SELECT * FROM six_hourly_snapshots WHERE window_end = '2024-03-13'
