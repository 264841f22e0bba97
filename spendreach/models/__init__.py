"""Scoring, forecasting and recommendation models trained on historical actions."""
