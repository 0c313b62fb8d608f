"""Structured Streaming jobs: continuous staging, upserts, fact appends and
feed monitoring. Each runs with a checkpoint so a restart resumes where the
last committed micro-batch ended."""
