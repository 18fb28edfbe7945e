"""leitura: Spark jobs that turn raw student test records into weighted
literacy indicators and compare them with published results and targets.

Subpackages
-----------
functions  column expressions shared by every job (codes, rounding, ordering)
operators  column-parameterised DataFrame operators (clean, reshape, join,
           metrics, quality, sketches, learning)
sources    readers, writers and catalog registration of Parquet tables
streaming  event encoding/decoding and Structured Streaming landing jobs
plans      the literacy pipeline (bronze -> silver -> gold) and its queries
config     session settings sized to the input, for whoever builds the session
"""

__version__ = "0.1.0"
