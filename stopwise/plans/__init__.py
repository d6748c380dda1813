"""Ready-made jobs, each a function of a session and a data folder that returns a DataFrame.

A job that writes something takes ``out_dir``, by default a new folder in the shared scratch
folder. Where SQL can state a job's result, the constant ``<JOB>_SQL`` beside it does so in DuckDB's
dialect, written for clarity rather than for scale. The tests hold the two against each other.
"""
