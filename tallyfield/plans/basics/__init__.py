"""Basic operations used by the larger jobs, each exposed as a query that can be run and inspected independently."""
