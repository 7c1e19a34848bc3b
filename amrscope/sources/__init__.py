"""Readers and writers: the Parquet tables of a run folder, raw exports
(TSV/CSV, id lists, gene-finder files, genome archives) and job outputs."""
