"""Text corpus preprocessing for language model training.

Cleaning: ``main_text``, ``language``, ``quality`` and ``decontamination``.
Deduplication: ``line_runs``, ``passages`` and ``simhash``.
Output and search: ``packing``, ``token_files`` and ``neighbours``.
``queries`` applies each to a directory of tables. Nothing else in hitloom imports this package.
"""
