"""Model training, tuning and explanation.

Model inputs are stored in ``features``, an array of non-null doubles. Training rows also have a
``label``, plus a ``fold`` when cross-validated. Every model implements ``score(rows)``, which adds a
``score`` column. Only model-sized aggregates are collected to the driver.
"""
