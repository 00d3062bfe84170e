"""Distributed operators: statistics, binning, model fitting and scoring."""
