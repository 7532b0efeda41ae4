"""Jobs and reports, one package per topic.

In each package, the named modules operate on DataFrames and layers; ``queries`` runs them over the tables of a
folder or a warehouse; and ``sql`` provides equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
