"""Experiment tracking: experiments, their runs and logged models, and the metric points that runs log."""
