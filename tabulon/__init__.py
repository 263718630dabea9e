"""Spark jobs for invoice unbundling, transfusion audits and report extracts.

Every job is a plain ``DataFrame -> DataFrame`` function (see ``tabulon.plans``)
built from column expressions in ``tabulon.functions`` and a few reusable
relational operators in ``tabulon.operators``. Readers and writers live in
``tabulon.sources`` and incremental versions of the jobs in ``tabulon.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
