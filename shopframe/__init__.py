"""shopframe: retail data cleaning and sales reporting on Apache Spark.

The library is a set of DataFrame operators (``shopframe.operators``) built
only from Spark's own expressions, the readers and writers they need
(``shopframe.sources``), shared column expressions (``shopframe.functions``),
ready-made jobs that run them over a folder of tables (``shopframe.plans``)
and Structured Streaming versions of the incremental jobs
(``shopframe.streaming``).
"""

__version__ = "0.1.0"
