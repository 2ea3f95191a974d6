"""Whole jobs, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the inputs as ``<name>.parquet``. Jobs
whose purpose includes an output write it below the session's shared
folder (see :mod:`aviary.session`) and return what they wrote.
"""
