"""Column expressions: text normalisation, MIC binning, rounding and
p-values.  All but the p-values compile to JVM code."""
