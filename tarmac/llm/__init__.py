"""Operations on text corpora for training language models.

Each module holds one operation as functions from DataFrames to DataFrames, and a ``run_*`` job
over a folder of Parquet tables. Nothing else in the library depends on this subpackage.
"""
