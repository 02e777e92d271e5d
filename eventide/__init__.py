"""eventide: event analytics on Spark DataFrames and Structured Streaming.

The library turns raw behaviour logs, access logs, sensor feeds, login and
order event feeds, free text and message-topic dumps into typed tables,
sliding-window leaderboards, keyed metrics, failed-login alerts and order
payment tracking.

Layout:

* ``sources``    fixed-schema readers for tables, line files, streams and topics
* ``functions``  Column expressions: strict field parsing, tokenizing, decoding
* ``operators``  DataFrame -> DataFrame building blocks (windows, top-N,
                 sequence detection, arrival-order lateness, sketches)
* ``plans``      the end-to-end batch jobs, one function per job
* ``streaming``  the continuous versions of the jobs
"""

__version__ = "0.1.0"
