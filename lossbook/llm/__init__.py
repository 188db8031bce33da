"""Text corpus preprocessing for language-model training.

Includes filtering (``toxicity``, ``quality_classifier``, ``line_rules``), near-duplicate removal
(``simhash``), benchmark decontamination (``decontamination``), licence detection (``licenses``),
source mixing (``mixing``, ``topics``), tokenization (``pieces``, ``token_counts``,
``token_files``), vector search (``impact_search``), conversation repair (``conversations``) and
spelling variant grouping (``spelling``).

Documents are rows with ``doc_id`` and ``text`` columns. The rest of lossbook does not depend on
this package. Executors require NumPy and PyArrow, plus xxhash, tokenizers or sentencepiece for the
operators that use them.
"""
