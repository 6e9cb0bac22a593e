"""critiq: review analytics on Spark.

Batch and streaming jobs over business reviews: ratings, keyword and cue-word
statistics, lexicon sentiment, result-store maintenance, ingest validation,
stream publishing, dataset resampling and run-log analytics.  Every operator
is a function from DataFrames to a DataFrame, so Catalyst plans the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
