SELECT * FROM feature_table WHERE COLUMNS(*) IS NOT NULL
