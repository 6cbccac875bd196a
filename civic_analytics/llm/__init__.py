"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface:

* ``text_scoring``   - how predictable each text is, by mixed bit predictors
* ``contamination``  - passages of a benchmark inside documents
* ``url_rules``      - allow and block rules for URLs
* ``repeated_spans`` - passages that earlier documents already hold
* ``similar_texts``  - groups of texts that share most of their word shingles
* ``piece_counts``   - token counts without producing tokens
* ``page_text``      - the main text of web pages
* ``packed_ids``     - token ids in compact files with random access
* ``line_quality``   - line cleaning and document quality rules
* ``byte_pairs``     - byte-level encoding and decoding
* ``vector_codes``   - short codes for vectors, from learned codebooks
* ``quality_model``  - document quality learned from labels
* ``lexical_search`` - the documents that match queries best by shared terms

``queries`` applies them to the tables of a data folder.
"""
