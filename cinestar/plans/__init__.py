"""The film warehouse: dimensions, fact, star, reports and load jobs."""
