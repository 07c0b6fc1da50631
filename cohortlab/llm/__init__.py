"""Operators that prepare text and vectors for training language models, each a function over DataFrames."""
