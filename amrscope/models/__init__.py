"""Resistance classifiers on genome x gene features.

Training data stay distributed: MLlib estimators fit on vector columns, and
the custom families (boosted stumps, discriminant analysis, nearest
neighbours) are written as grouped aggregations and joins.  Only fitted,
model-sized results (a vocabulary of kept genes, coefficient vectors, class
moments) reach the driver.
"""
