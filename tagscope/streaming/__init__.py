"""Structured Streaming jobs: workbook ingest from a watched folder and running counts over agenda
rows.  Progress lives in each query's checkpoint folder; results are appended through
:class:`tagscope.sources.batch_log.BatchLog`, so stops, restarts and replayed batches neither lose nor
double-count anything."""
