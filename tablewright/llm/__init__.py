"""Preparing text and vectors for training language models: language mixtures,
secrets, quality rules, tokens, near copies, packing, main text of web pages,
toxicity and nearest neighbours."""
