"""Runnable jobs and reports: each takes a session and a folder of tables, returns a DataFrame.

Jobs that publish tables write them under a fresh run folder in the shared work area named
by ``spark.checkpoint.dir`` and return a scan of what they wrote.
"""
