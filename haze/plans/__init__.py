"""Runnable jobs: each takes a session and a folder of Parquet tables and
returns the job's result as a DataFrame (streams are run to completion first)."""
