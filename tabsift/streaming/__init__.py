"""Structured Streaming jobs that update results as files arrive in a table's directory.

By default, a job processes all available files, stops and returns its stored result. Rerunning with
the same ``out_dir`` resumes where it left off, even after a crash, without double-counting rows.
With a trigger ``interval`` such as ``"1 minute"``, it keeps running. Late data is never dropped.
"""
