SELECT * EXCLUDE (arrival_time, is_valid) FROM first_live_window
