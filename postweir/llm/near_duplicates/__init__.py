"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

``vectors`` computes shingle weights, ``signatures`` builds MinHash signatures and LSH band keys,
``links`` verifies candidate pairs, and ``classes`` provides the two operators that run these steps.
"""
