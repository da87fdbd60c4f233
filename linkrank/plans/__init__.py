"""Utilities for truncating query plans and mitigating skew: scratch tables, salting, range-partitioned windows."""
