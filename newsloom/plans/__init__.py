"""End-to-end jobs. Each takes a SparkSession and an input table directory and returns a DataFrame.

Jobs that write output also take ``out_dir`` and return the rows read back from it. If ``out_dir``
is omitted, they write to the session's subdirectory of the checkpoint directory.
"""
