SELECT *, strftime(window_end, '%Y-%m-%d') AS dt FROM six_hourly_snapshots WHERE hour(window_end) = 0
