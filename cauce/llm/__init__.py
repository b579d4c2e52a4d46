"""Operators that prepare text for training language models.

Each module holds one operator, which takes and returns DataFrames, and the job that
applies it to a folder of tables:

* ``mixing`` - mix sources to target shares by repeating documents
* ``personal_data`` - find and redact e-mail addresses, IPs, card and phone numbers
* ``chat_format`` - write conversations in a chat template with a loss mask
* ``decontamination`` - find benchmark passages in training documents
* ``language_id`` - predict the language of documents
* ``nearest`` - exact nearest vectors by inner product
* ``html_text`` - main text of web pages
* ``passage_dedup`` - remove passages that repeat across documents
* ``secrets`` - find credentials
* ``simhash`` - group near-duplicate documents
* ``lexical_search`` - rank documents for text queries, with an index stratified by length
* ``url_filter`` - judge URLs by rules on hosts and path prefixes
* ``token_alignment`` - align the tokens of two tokenizers

Nothing else in the library imports this package.
"""
