"""roadlens: road-intersection enforcement analytics on Apache Spark.

Judges vehicle passages with signal, speed and seatbelt rules, builds tickets,
decodes and cleans producer messages, summarises traffic per location in
event-time windows (batch and Structured Streaming), loads imperfect stored JSON
files, and answers the dashboard's search and report queries, all with built-in
DataFrame operations.

Layout:
    functions/  column expressions: tolerant scalar parsing, JSON text tests, time
    operators/  DataFrame -> DataFrame steps: rules, cleaning, summary, reports
    sources/    tables, hub messages, container files, and sinks
    streaming/  the enforcement job and the producer as streaming queries
    plans/      named jobs of (spark, data_dir) -> DataFrame over stored tables

`python -m roadlens --list` lists the jobs; `python -m roadlens JOB DATA_DIR` runs one.
"""

__version__ = "0.1.0"
