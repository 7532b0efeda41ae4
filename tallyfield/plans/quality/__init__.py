"""Data quality checks for keys and answers. Checks return counts and a pass/fail result; they never fail a job."""
