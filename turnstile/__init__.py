"""Transit ridership warehouse jobs on Spark.

The package turns a wide station sheet into a star schema, moves the star between
databases, files and the catalog, answers ridership and network questions, checks
data quality, counts words, and streams train-arrival messages into files and
keyed tables. Every operator takes and returns DataFrames; nothing is collected
to the driver apart from small metadata such as split bounds.
"""

from turnstile.star import Star, read_star

__all__ = ["Star", "read_star"]
