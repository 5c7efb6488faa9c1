"""Taxi warehouse models: each is a function from DataFrames to a DataFrame."""
