"""Clickstream anomaly and operations-assistant jobs on Apache Spark.

Layers: ``functions`` (Column expressions), ``operators`` (DataFrame -> DataFrame
steps), ``sources`` (inputs and table storage), ``streaming`` (Structured Streaming
ingest) and ``plans`` (jobs over a data folder that compose the operators).
"""
