"""Jobs: read sources, run the operators, write sinks, and return what was
written. ``candlewick.plans.queries`` exposes each job as a function of
``(spark, tables)``, where ``tables`` is a folder of ``<name>.parquet``
tables."""
