"""Structured Streaming jobs that update tables incrementally as input files arrive.

Each job reads Parquet files from `<inbox>/<table>/` and writes its results and checkpoint under one
output directory. When restarted with the same directory, it resumes from the checkpoint.
"""
