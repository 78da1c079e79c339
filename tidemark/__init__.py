"""tidemark: strict incremental ingest, type 1 merge, change capture and type 2 history on Spark.

Operators are DataFrame → DataFrame functions (``tidemark.operators``) over
the record layouts in ``tidemark.schema``; sources read landed lines, CSV
files and the flow's Parquet tables (``tidemark.sources``); streaming jobs
run the same operators under ``foreachBatch`` (``tidemark.streaming``); the
named jobs that read a whole flow live in ``tidemark.plans``.
"""
