"""Named jobs over a folder of tables, each ``job(spark, data_dir)``.

* ``geography``        the twelve geography reports, further analytics, the report pack
* ``staging_profile``  the profiling study of the staging table
* ``staging_reports``  staging reports, variant search and approximate profiling
* ``quality``          declared constraint checks, geography load and clean statistics
* ``normalized``       the eight-table model: build, validate, write, extend, round trip
* ``deliveries``       delivered files: parse, quarantine, append once, upsert, consistency
* ``classifier``       category code suggestions for delivered lines
"""
