"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; ``queries.py`` applies the operators to whole tables. Every
operator selects the columns it needs by name, so extra columns never get in its way.
"""
