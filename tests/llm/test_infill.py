"""Moved middles against slicing by unit, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from meterline.llm import infill


@pytest.mark.parametrize("unit", ["line", "character"])
def test_moved_middles_equal_slices_and_can_be_undone(spark, odd_docs, no_docs, unit):
    more = [(100 + i, t) for i, t in enumerate(["a<P>b", "\n", "\n\n\né日\nx", "x", "é🎉\n" * 50, "one\ntwo\r\nthree"])]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    moved = infill.move_middles(docs, unit=unit, percent=90)
    rows = moved.withColumn("back", infill.restored_text(F.col("fim_text"), F.col("fim_form"))).collect()
    assert len(rows) == docs.count() and {r.fim_form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        text = r.text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
        name = "" if r.doc_id is None else r.doc_id
        digest = hashlib.sha256(f"7:{name}".encode()).hexdigest()
        one, two, chance, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
        first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        p, m, s = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
        want = ("psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m))
        if order % 100 < 50:
            want = ("spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m))
        if not text or chance % 100 >= 90 or re.search("<[PSM]>", text):
            want = ("plain", text, None, None)
        assert (r.fim_form, r.fim_text, r.fim_prefix_chars, r.fim_middle_chars) == want
        assert (r.fim_units, r.back) == (len(units), text)
    assert infill.move_middles(no_docs, unit=unit).count() == 0


def test_other_columns_stay(odd_docs):
    moved = infill.move_middles(odd_docs)
    assert set(odd_docs.columns) < set(moved.columns) and "_cut" not in moved.columns
