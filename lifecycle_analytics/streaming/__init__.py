"""Structured Streaming versions of the daily, activation, monthly and cohort jobs."""
