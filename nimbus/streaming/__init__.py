"""Structured Streaming jobs: continuous ingest, running KPIs and run-file quarantine.

Each job reads a folder as a file stream and does its work in ``foreachBatch``. Every output of
a micro-batch is written to a folder named after the batch id and replaced when the batch is
replayed after a restart, so replays add nothing; the stream's checkpoint keeps the progress.
"""
