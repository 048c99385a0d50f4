"""Reusable DataFrame operators: history, cleaning, statistics, preparation, models."""
