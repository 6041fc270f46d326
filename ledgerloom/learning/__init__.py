"""Behavior-based address classification: features, models, training and evaluation."""
