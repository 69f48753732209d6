"""Preparation of text corpora for training language models: quality rules,
near-duplicate joins, substring de-duplication, mixing, packing, fingerprints,
token counts, toxicity scores, page extraction and language-model scores."""
