"""Operators: DataFrame-to-DataFrame steps of sweeps, search, snapshots and reports."""
