"""The marketplace analyses.

Each analysis is a pure function of DataFrames, named for what it returns,
plus a ``*_job(spark, root)`` that loads the extracts under ``root`` and calls
it.  Rows are taken as given: repeated rows, earlier order versions and
repeated account rows count again through every join, as the analyses were
specified, unless an analysis says it uses the current order version.
"""
