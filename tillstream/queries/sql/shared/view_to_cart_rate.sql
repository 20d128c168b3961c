(20000 * carts + views) // nullif(2 * views, 0) / 100
