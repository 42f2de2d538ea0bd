"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to the landed text tables:

* ``passages``       repeated passages across documents (MinHash bands, exact Jaccard)
* ``conversations``  collapse of conversation snapshots and chat rendering
* ``embeddings``     near-equal vectors (cross-polytope hashing, exact cosine)
* ``secrets``        credential findings, judged by a random forest
* ``token_files``    token ids in a word-aligned binary format
* ``contamination``  test items inside documents (MinHash containment search)
* ``urls``           url rules and a boosted-tree verdict for the rest
* ``simhash``        near-equal documents (SimHash, vantage-point tree)
* ``packing``        token sequences of equal length (first-fit decreasing)
* ``prefix_trie``    conversations that begin alike (bitmaps of conversations)
* ``search``         ranked search with exact scores (terms shared out to owners)
* ``private_data``   personal data and the words that reveal it (corpus co-occurrence)
* ``languages``      language identification (error-correcting output codes)
"""
