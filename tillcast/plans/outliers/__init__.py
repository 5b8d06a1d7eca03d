"""Outlier detection for hourly demand and prices."""
