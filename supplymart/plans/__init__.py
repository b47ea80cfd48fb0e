"""Whole reports and batch jobs. Each takes a session and the folder of source tables.

``sql/`` states the same results in plain DuckDB SQL, and the tests compare the two.
"""
