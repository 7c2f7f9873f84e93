"""Scoring, forecasting and topic models, trained on Spark and evaluated on later data."""
