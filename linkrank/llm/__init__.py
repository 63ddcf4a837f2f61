"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of input tables. Nothing outside this package imports
it.
"""
