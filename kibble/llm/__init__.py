"""Operators that prepare text and vectors for training language models.

* ``word_ids``            word-wise tokenization with a cache, exact to the ``tokenizers`` library
* ``best_fit_packing``    documents cut and packed into fixed-length training sequences
* ``simhash_groups``      near-duplicate documents by SimHash fingerprints and vantage points
* ``repeated_passages``   passages that repeat across documents, found level by level and removed
* ``toxicity``            toxicity scores from the nearest labelled examples
* ``vector_cells``        near-duplicate vectors by lattice cells
* ``neighbour_graphs``    approximate nearest neighbours by one layered graph per shard
* ``balanced_shards``     documents placed into output shards of near equal size
* ``piece_encoding``      SentencePiece encoding and decoding by backtracking
* ``token_rollups``       token totals kept current by signed changes
* ``url_lists``           captures checked against dated URL lists
* ``secrets``             credentials in texts, by form and by tests of randomness
* ``phrases``             phrases whose words occur together more often than chance
* ``merkle_manifest``     digests that prove which rows a dataset holds
* ``numbering``           gapless positions inside groups of any size
* ``local_links``         groups of linked rows inside one task

Nothing else in the library imports this package.
"""
