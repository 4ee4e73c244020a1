"""Lazy ``DataFrame -> DataFrame`` operators over plays, summaries and lines.

Operators never trigger an action; thresholds are keyword arguments and output
columns keep the warehouse's names.
"""
