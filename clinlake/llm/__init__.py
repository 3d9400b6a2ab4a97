"""Operations on text corpora for training language models.

Each module holds one operator over tables of documents (``doc_id``, ``text``) or
records; :mod:`clinlake.llm.queries` applies them to a folder of Parquet tables.
Nothing else in the library imports this subpackage.
"""
