SELECT [{'distance_pct': 30, 'min_samples': 2}] AS choices
