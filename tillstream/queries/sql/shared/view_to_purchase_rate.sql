(20000 * purchases + views) // nullif(2 * views, 0) / 100
