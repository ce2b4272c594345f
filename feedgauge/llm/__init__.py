"""Text corpus preprocessing for language model training.

* Filters: ``quality_classifier``, ``quality_rules``, ``similarity_join``, ``decontamination`` and
  ``url_filter``.
* Scoring and labelling: ``language_model`` and ``licenses``.
* Formats: ``bpe``, ``token_files`` and ``warc``.
* ``queries`` runs each of these on a directory of input tables.

Reports return ``doc_id`` or ``page_id`` plus their computed columns. Filters return the passing
rows and preserve all input columns, regardless of name. The rest of the library does not depend
on this package.
"""
