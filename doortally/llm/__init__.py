"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Cleaning      ``language``, ``jaccard``, ``substrings``, ``fingerprints``
Assembly      ``mixing``, ``packing``, ``sharding``
File formats  ``warc``, ``token_store``
Search        ``neighbours``

Documents are rows with an integer ``doc_id`` and a ``text`` column. ``queries`` applies each operator to a directory
of tables.
"""
