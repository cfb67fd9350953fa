"""Plans of the warehouse: cleaning, normalization, the star build and the jobs."""
