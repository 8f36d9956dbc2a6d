"""Batch jobs and named queries over the student tables.

Each query function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that must write their results write JSON Lines
into a fresh folder below the session's checkpoint folder and return what they wrote.
"""
