"""Profile and data-quality queries against their reference SQL, on small and odd tables."""

from __future__ import annotations

import pytest

from authwatch.operators import quality
from conftest import assert_same_as_sql


def test_quarantine_keeps_unreadable_ports(spark, odd_dir):
    from authwatch.sources.tables import login_attempts

    typed, quarantine = quality.cast_login_types(login_attempts(spark, odd_dir))
    q = quarantine.collect()
    assert all(r.port_text is not None for r in q)
    ids = {r.attempt_id for r in q}
    assert typed.where(typed.attempt_id.isin(list(ids)[:50])).count() == 0 if ids else True
