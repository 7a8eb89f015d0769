"""Fitting, tuning, saving and applying failure classifiers."""
