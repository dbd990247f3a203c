"""Operators for preparing language-model training text with Spark.

Each module holds one operator and its general interface; ``queries`` applies
them to the stored tables with production parameters.  The rest of the library
does not depend on this subpackage.
"""
