"""Tests for memory usage when parsing a batch of pages."""

import tracemalloc

import pyarrow as pa

from newsloom.operators.extraction import PORTAL, parse_in_slices
from tests.support.builders import item, listing


def test_peak_python_memory_does_not_scale_with_batch_size():
    summary, peak_bytes = "은행 횡령 " * 500, []

    def extract_summary(page):
        return page.text(page.select(PORTAL.summary)[0])

    for batch_size in (200, 2000):
        pages = pa.array([listing(item(summary=summary))] * batch_size)
        tracemalloc.start()
        summaries = parse_in_slices(pages, extract_summary, pa.string())
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert summaries.to_pylist() == [summary] * batch_size
    assert peak_bytes[1] < 2 * peak_bytes[0]
