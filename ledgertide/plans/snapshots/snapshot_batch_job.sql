SELECT *, '2024-03-13' AS dt FROM six_hourly_snapshots WHERE window_end = '2024-03-13'
