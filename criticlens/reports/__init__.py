"""Analyst reports. Each takes staged rows, a mart or model output and returns a DataFrame."""
