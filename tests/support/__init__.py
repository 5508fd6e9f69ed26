"""Test utilities: small input tables, assertion helpers and brute-force reference implementations of the jobs."""
