SELECT flatten([[{'distance_pct': d, 'min_samples': m} FOR m IN [2, 6]] FOR d IN [20, 30, 40]]) AS choices
