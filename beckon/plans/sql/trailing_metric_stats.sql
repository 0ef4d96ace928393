-- Answer metrics over the trailing windows.
SELECT * FROM windowed_metric_stats WHERE window_days IN (3, 7, 14)
