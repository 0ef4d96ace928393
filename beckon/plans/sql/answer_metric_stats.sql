-- Answer metrics over the whole answer history.
SELECT * EXCLUDE (window_days) FROM windowed_metric_stats WHERE window_days = 51
