"""Exploratory statistics and feature preparation for any flat table."""
