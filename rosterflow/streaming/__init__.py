"""Continuously running jobs on Structured Streaming.

Sources are folders that deliveries land in; progress lives in a checkpoint
folder, and every micro-batch writes its output under its own batch id with an
overwrite of that batch only.  A restart re-runs at most the unfinished batch,
with the same input files, and replaces its partial output: results are
written exactly once.

A landed file is always read whole within one micro-batch, so per-file
results (such as quality counts) are exact however many files a batch takes.
"""
