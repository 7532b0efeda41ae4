"""Sketches, sampling, bootstrap errors, survey weighting, outlier trimming and record linkage."""
