"""Operators that turn a text corpus into training data for language models.

======================  ==================================================================
``quality``             Score document quality using weak supervision from heuristics
``toxicity``            Score documents and locate toxic spans with a conditional random field
``exact_dedup``         Find exact duplicates by assigning block IDs, without hash collisions
``near_dedup``          Cluster near-duplicate texts by weighted MinHash over TF-IDF shingles
``embedding_dedup``     Cluster similar embeddings, filtering candidate pairs by binary codes
``mixing``              Mix sources to target weights by Sainte-Laguë apportionment
``packing``             Pack tokenised documents into full sequences by minimum bin slack
``chat``                Format conversations as prefix trees with attention intervals
``token_files``         Write and read fixed-length token sequences as Arrow streams
``warc``                Write and read web archives, indexed by ``capture_index``
======================  ==================================================================

``queries`` runs each operator on a data folder. The remaining modules are shared utilities.

Each operator reads only the columns listed in its docstring, so other columns may have any name.
Null text is treated as empty, duplicate rows are counted individually, and empty input produces
empty output. Intermediate tables are written to ``spark.checkpoint.dir`` and survive executor loss.
"""
