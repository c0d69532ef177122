SELECT [{'distance_pct': 30, 'min_samples': 6}] AS choices
