"""Fitted models: regressions, predictions, segments, multiple imputation and plausibility scores."""
