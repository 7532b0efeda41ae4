"""End-to-end pipelines from CSV deliveries to cleansed tables and published comparisons."""
