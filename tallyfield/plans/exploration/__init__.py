"""Exploratory queries on staged survey years, and joins across years and entities."""
