"""Reusable DataFrame operators: scaling, statistics, occupancy, geometry, ranking, sampling, models."""
