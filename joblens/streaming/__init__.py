"""Streaming jobs.

Each job incrementally processes the files that have landed since its last run, updates its output table and
exits. Rerunning it with the same ``out_dir`` resumes where the previous run stopped.
"""
