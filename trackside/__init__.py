"""Process rail timetables and live train feeds with Apache Spark.

``sources`` read input files, ``operators`` transform DataFrames, ``jobs`` and ``streaming``
maintain warehouse tables, ``models`` train on historical data, and ``plans`` bind all of these to
a directory of input tables.
"""

__version__ = "0.1.0"
