"""haze: air-quality sensor analytics on Apache Spark.

Batch and streaming jobs that decode sensor readings from a topic dump,
validate them, raise air quality index (AQI) alerts, summarise trends,
write time-series and relational sinks, work over stored history replies
of an air-quality service, and train and apply a PM2.5 forecaster across
many stations at once.

Every operator is a function from DataFrame(s) to DataFrame; the
``haze.plans`` modules wire them into runnable jobs over a folder of
Parquet tables.
"""

__version__ = "0.1.0"
