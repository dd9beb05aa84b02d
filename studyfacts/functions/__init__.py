"""Spark SQL expression builders.

Builders take and return SQL strings, for use in ``selectExpr``, ``where`` and ``F.expr``. Column
and expression arguments are SQL; constants such as phrases are plain Python values and are quoted
here. A SQL string reaches the JVM in one call, whereas every ``Column`` operator costs several,
which adds up to seconds on plans that repeat an expression for each fact.
"""
