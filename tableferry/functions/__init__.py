"""Scalar expression builders.

Each takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``functions.expr``.
A migration generates several expressions for every column of every table. SQL strings reach Spark in
one call per column, which is about 40 times faster than building the expressions from ``Column`` objects.
External names and values are only interpolated through :func:`sql.quoted` and :func:`sql.literal`.
"""
