"""Operators that turn raw text, pages and vectors into training data.

Each module holds one operator: a function from DataFrame to DataFrame with its
parameters, and a thin query function of ``(spark, folder)`` that applies it to
a whole table of ``folder``.

- ``languages``: language identification with error-correcting output codes.
- ``boilerplate``: lines that repeat across the pages of one site.
- ``near_text``: near-duplicate documents by MinHash signatures.
- ``near_vectors``: near-duplicate embeddings by balanced binary codes.
- ``passages``: passages repeated across documents.
- ``fingerprints``: sketches that tell which paragraphs differ between versions.
- ``shards``: stable placement of rows into shards.
- ``warc``: web archives, written and read back past damaged parts.
- ``mixing``: repeating or thinning documents to reach target weights.
- ``pieces``: SentencePiece encoding and decoding.
- ``inner_products``: exact search for the largest inner products with ball trees.
- ``collocations``: phrases that recur more than their parts suggest.
- ``lexical_search``: ranked search by terms over impact-sorted lists.
"""
