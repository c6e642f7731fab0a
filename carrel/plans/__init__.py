"""Multi-step batch jobs that write their results as tables in an ``output`` folder.

Jobs never modify their input and are safe to interrupt and rerun: readers see the previous table
versions until the new ones are complete. If ``output`` is omitted, a job writes to a new folder
under ``spark.checkpoint.dir``.
"""
