"""Ready-to-run jobs over a raw layer. Each takes (spark, data_dir) and returns a DataFrame.

Jobs that write tables also take `output_dir`. Rerun with the same directory to resume or refresh;
if it is omitted, the job writes to a new directory under the session's checkpoint directory.
"""
