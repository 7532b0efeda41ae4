"""Entity cleansing: rules, the audited job that applies them, and imputation of body measurements."""
