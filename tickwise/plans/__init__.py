"""End-to-end jobs over a folder of stored tables, one function per named query.

Each job takes ``(spark, folder)`` and returns a DataFrame; jobs that write
tables put them under the session's checkpoint folder and return what they
wrote, read back.
"""
