"""factorflow: enrich keyed sensor streams from a changelog of per-key scale factors, on Spark.

Readings arrive on one keyed log, scale factors on another (a changelog where a
record replaces its key's factor and a tombstone removes it). The library scales
each reading by the factor its key holds, either live (Structured Streaming, in
arrival order) or as a batch replay of history (record time), and provides the
changelog views, raw-frame codecs and reports that go with that job.
"""

__all__ = ["schemas", "session"]
