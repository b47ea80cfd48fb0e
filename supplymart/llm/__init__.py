"""Text corpus preprocessing for language model training.

``toxicity``      string-kernel SVM that detects insults, including obfuscated ones
``fingerprints``  invertible Bloom filters that find the paragraphs that differ between two versions
``mixing``        token budget allocation over a domain, language and source hierarchy
``packing``       bin packing of tokenized documents into as few fixed-length sequences as possible
``quality``       repetition rules and distance from per-language baseline histograms
``language``      language identification with hyperdimensional vectors
``jaccard``       exact near-duplicate clustering with a grouped prefix join
``licenses``      license notice detection, with spans and coverage
``token_counts``  unigram tokenizer counts without materializing the tokens
``pii``           PII detection with patterns and a conditional random field
``whitening``     PCA whitening of embeddings using the Jacobi-Davidson method
``minhash``       near-duplicate clustering with tensored LSH banding, verified against the full sets
``spelling``      grouping of rare spellings under a common word at edit distance one
``jobs``          jobs that run these operators over a directory of tables

Most operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The rest of
``supplymart`` does not import this package.
"""
