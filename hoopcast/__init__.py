"""hoopcast: college-basketball forecasting jobs on Spark.

Loads box scores, results and schedules; builds point-in-time team features
with window functions and as-of joins; trains and cross-validates point-margin
models with MLlib; calibrates margins into win probabilities; and resolves
tournament brackets as joins.
"""
