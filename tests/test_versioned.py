"""Versioned tables: readers see the latest complete version; nothing is deleted."""

import os

from martlet.session import in_parallel


def test_in_parallel_returns_every_result():
    assert in_parallel({str(i): (lambda i=i: i * i) for i in range(5)}) == {str(i): i * i for i in range(5)}
