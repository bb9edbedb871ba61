"""Composed jobs: the medallion run from a raw file, the scheduled daily run and KPI publishing."""
