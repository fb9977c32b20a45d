"""Jobs that turn a raw text corpus into training data for language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of Parquet tables.
"""
