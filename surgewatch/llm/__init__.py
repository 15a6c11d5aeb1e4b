"""Jobs that prepare documents for language-model training.

Each module is one operator over plain DataFrames: secret scanning, toxicity and quality
scoring, benchmark decontamination, substring, line and near-duplicate removal, main-text
extraction, nearest-code search and byte-level tokenization.  ``queries`` applies them to the
``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` tables of a folder.
"""
