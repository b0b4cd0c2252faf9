"""Operators that prepare text corpora for language-model training.

Every operator takes documents as a DataFrame (``doc_id``, ``text``, any other columns) and is
built to run over whole corpora: no text is cut, no row is left out.
"""
