"""Operators that prepare text for training language models: language, duplicates, leaks, tokens, quality, chat."""
