"""Turn a web crawl into training data for language models.

``toxicity``                    toxicity scoring with a weighted lexicon
``warc``, ``capture_index``     web archives and their record index
``licenses``                    compression-based licence detection
``simhash``                     near-duplicate text detection
``bpe``                         byte-pair encoding and decoding
``pii``, ``surrogates``         PII pseudonymization with realistic surrogate values
``ann``, ``partition_router``   approximate nearest neighbour search with learned partitions
``packing``                     document packing into training sequences
``embedding_dedup``, ``lattice``  near-duplicate vector detection
``language``                    language identification for texts and pages
``line_dedup``                  line-level deduplication across documents
``spelling``, ``bit_slices``    grouping of spelling variants by their common forms
``divergence``, ``iceberg``     divergence between sources over frequent terms
``jobs``                        jobs that apply these modules to the corpus tables

The rest of tabsift does not depend on this package.
"""
