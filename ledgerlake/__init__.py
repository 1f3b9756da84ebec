"""ledgerlake: an hourly sales lakehouse on Spark.

Raw JSON sales batches are landed as bronze envelopes, checked against a
record contract, flattened into a typed silver table partitioned by event
day, checked for data quality and split into a daily star schema (four
dimensions and one fact) that Spark SQL serves.  Operational metrics of the
orchestrator are mapped to named series and rolled up, and a small crew-list
feed is read with a fallback.

Everything is a ``DataFrame -> DataFrame`` function; I/O sits at the edges in
``ledgerlake.sources`` and ``ledgerlake.plans``.
"""

__version__ = "0.1.0"
