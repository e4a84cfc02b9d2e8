"""Structured Streaming jobs over a landing folder of Parquet files.

Every job reads its stream with a declared schema, records progress in a checkpoint
folder and is run with ``trigger(availableNow=True)``: it processes whatever has
landed, in batches of ``max_files_per_trigger`` files, then stops. Running it again
with the same checkpoint resumes after the last committed batch, so a stop or a lost
executor neither loses nor repeats rows.
"""
