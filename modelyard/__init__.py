"""Spark jobs for machine-learning workspace data.

``functions`` contains column expressions, ``operators`` contains generic DataFrame transformations,
and ``sources`` handles all I/O. ``plans`` and ``streaming`` compose these into jobs.
"""
