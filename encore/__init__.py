"""encore: a PySpark engine that turns music-streaming activity logs and a song
catalogue into a star schema for listening analysis, and answers analytical,
quality, streaming and modelling queries over them.

Every job is a DataFrame plan: inputs are read with ``spark.read``, the work is
done by Catalyst-planned joins, aggregations and windows, and results are
written as Parquet tables.
"""

__version__ = "0.1.0"
