"""Batch jobs.  Each job is a DataFrame transformation; the ``run_*``
functions read the landed tables from a folder, run the job and, where the
job produces a table, write it and return what was written."""
