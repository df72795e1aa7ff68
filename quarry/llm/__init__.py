"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or pages, and beside it the query
that applies the operator to a folder of tables:

* ``toxicity``        class-conditional Kneser-Ney models of word spellings
* ``html_text``       boosted trees over DOM nodes pick a page's main text
* ``warc``            web archives written and read as chunked record tables
* ``pii``             personal data found by patterns and a skip-chain random field
* ``decontamination`` benchmark items found again in documents as templates
* ``simhash``         near copies by fingerprints a few bits apart
* ``language_model``  context-tree weighting over bytes
* ``line_dedup``      repeated lines dropped through a sharded minimal perfect hash
* ``mixing``          documents sampled so that sources meet target shares
* ``merkle``          tree fingerprints that show where two texts differ
* ``spelling``        words one edit apart grouped through variable-length grams
* ``periodic_runs``   stretches that repeat themselves, found with synchronising sets
* ``byte_bpe``        texts to the ids of a byte-level BPE vocabulary and back
"""
