"""tagscope: Spark DataFrame analytics for catalogues of records tagged with multi-valued labels.

A research agenda is the motivating case: each study belongs to an organisational unit and carries
comma-separated topics, development-gap codes and sector codes.  The package turns such tables into
bridges (one row per tag mention), frequency and ranking tables, drill-down listings, a topic-unit
collaboration graph, ingest and de-duplication jobs, and streaming counters.

Layout:
    functions/  Column expressions (splitting, trimming, code parsing, text folding).
    sources/    Readers and writers (Parquet tables, CSV, xlsx workbooks, exports).
    operators/  DataFrame -> DataFrame building blocks.
    plans/      Named jobs that read the tables of a folder and compose operators.
    streaming/  Structured Streaming jobs (workbook ingest, running counts).
"""

__version__ = "0.1.0"
