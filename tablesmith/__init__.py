"""tablesmith: profile flat tables, split them into a normalized model, check
constraints and run reports, all as Spark DataFrame jobs.

Layout:

* ``tablesmith.schemas``    declared table specs (columns, types, keys, widths)
* ``tablesmith.workspace``  the shared folder jobs write to and checkpoint in
* ``tablesmith.sources``    typed table reads, CSV load, table sinks, delivery parsing
* ``tablesmith.functions``  column expressions (list splitting, ages, dates, rounding)
* ``tablesmith.operators``  generic DataFrame -> DataFrame operators
* ``tablesmith.plans``      named jobs over a data folder, one function per job
* ``tablesmith.streaming``  Structured Streaming jobs over delivered lines
"""

__version__ = "0.1.0"
