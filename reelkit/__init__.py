"""reelkit: distributed analytics for a movie site on PySpark.

The package is organised by role:

- ``sources``   declared schemas and readers for the site's tables, text export
- ``functions`` column expressions (text tokens, titles, genres, log lines, JSON)
- ``operators`` reusable DataFrame -> DataFrame building blocks (current ratings,
                global ranks, skew-split ordered windows, graphs, matrices, stats)
- ``plans``     the jobs themselves: each takes ``(spark, data_dir)`` and returns
                a DataFrame
- ``streaming`` Structured Streaming jobs over the activity, ratings and reviews
                tables
"""

__version__ = "0.1.0"
