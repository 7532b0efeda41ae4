"""The published reports: smoking and cohort views, and comparisons between states."""
