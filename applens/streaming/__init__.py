"""Structured Streaming jobs: incremental cleaning, live KPIs, snapshot refresh and mail landing.

Every job reads a landing folder as a file stream, keeps its progress in
a checkpoint, and can be stopped and restarted on that checkpoint without
losing or repeating input. By default a job processes whatever has landed
and returns, for scheduled runs; with `every_seconds` it keeps running and
starts a micro-batch at that interval.
"""
