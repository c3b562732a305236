"""Distributed model fitting on full tables; only parameters and aggregates leave the executors."""
