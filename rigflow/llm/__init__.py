"""Operators that prepare text corpora for language-model training.

The subpackage is self-contained: it uses general helpers of the library, and
nothing outside it imports it.
"""
