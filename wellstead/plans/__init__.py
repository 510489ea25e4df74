"""Oil and gas pipelines, with one package per subject area.

In each package, ``jobs`` contains the entry points, which take a SparkSession and directory paths.
The other modules contain DataFrame transformations, and ``sql`` has SQL equivalents for validation.
"""
