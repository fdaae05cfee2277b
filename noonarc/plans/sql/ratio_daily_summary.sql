SELECT * EXCLUDE (covered) FROM stream_ratio_daily WHERE covered
