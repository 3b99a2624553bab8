"""eventide: event analytics on Spark DataFrames and Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a function
returning a small named tuple of DataFrames when an input must be split, for
example into accepted rows and rejects). Keys, time columns, window sizes and
delays are parameters; the defaults are those of the mobile-app analytics
workload this library was built for.
"""

__version__ = "0.1.0"
