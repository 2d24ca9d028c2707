"""Relational operators over games, statistics, predictions and runs."""
