"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its
own parameters, and a job ``fn(spark, data_dir)`` that applies it to a whole
table. Nothing outside this subpackage depends on it.
"""
