"""Streaming jobs that incrementally update stored tables as invitation and answer files arrive.

Each call processes all files added since the last call with the same output folder, then returns the table;
schedule it to meet your freshness requirements. No watermark is used, because late data is always included.
Results are independent of arrival order, batch size and restarts.
"""
