"""Spark jobs that load, report on and model industry payments to physicians."""
