"""End-to-end jobs over a folder of landing tables, one function per result.

Each job is ``job(spark, tables_dir) -> DataFrame``; see ``series``,
``frame``, ``forecast``, ``refresh`` and ``particula.streaming``.
"""
