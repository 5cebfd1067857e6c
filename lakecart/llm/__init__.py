"""Preparing text for language-model training: filters, de-duplication, packing and formatting.

Every module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` runs them over a folder of tables.  Nothing else in the library
imports this package.
"""
