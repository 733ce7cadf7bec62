"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files that have arrived since its last run, ``files_per_batch`` at a time, and
returns the updated table. Rerun it with the same ``output_dir`` to resume, or set
``spark.modelyard.pollInterval`` to run it continuously.

All streaming state is kept on disk in Spark's state store, and no batch reads the output of earlier
batches. Late data is never dropped: rows that arrive after their window closes go to a side table.
"""
