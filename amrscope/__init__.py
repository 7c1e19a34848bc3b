"""amrscope: antimicrobial-resistance surveillance analytics on Apache Spark.

The package cleans susceptibility-test records, builds genome-by-gene
feature tables from gene-finder output, computes the cohort statistics
used to decide which drugs can be modelled, and trains and evaluates
resistance classifiers with clinical error metrics.  Every operator is a
``DataFrame -> DataFrame`` function; the jobs in :mod:`amrscope.plans`
compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
