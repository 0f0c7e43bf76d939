"""Spark analytics for movie ratings and labelled hotel-review text.

Jobs are in :mod:`cinelex.jobs`; the analyses they run are in :mod:`cinelex.plans`.
"""
