"""Descriptive statistics on valid answers: trends, rankings, cubes and measures of association."""
