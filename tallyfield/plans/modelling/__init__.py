"""Build and maintain entity tables from staged interviews."""
