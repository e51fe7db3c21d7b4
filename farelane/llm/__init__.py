"""Operators that prepare text, web and chat corpora for training language models."""
