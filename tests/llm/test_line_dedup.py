"""Dropping lines that many documents share, on small made-up rows and against the reference SQL."""

import pytest

from locuspick.llm import jobs, linededup
from tests.oracle import assert_same, data_dir

NOTICE = "All rights reserved, see the terms of use of this site"


def _kept(docs, **bounds):
    return {(r.row.doc_id, r.row.note): (r.text, r.n_lines, r.n_dropped) for r in linededup.drop_shared_lines(docs, ["doc_id", "note"], **bounds).collect()}


def test_shared_lines_stay_in_the_last_document_only(spark):
    rows = [(1, f"one\n{NOTICE}\n", "a"), (2, f" {NOTICE.upper()}\t\n{NOTICE}\ntwo", "b"), (3, f"{NOTICE}\n\nthree\n{NOTICE}", "c"),
            (4, None, "d"), (5, "", "e"), (None, NOTICE, "f"), (None, f"no key\n{NOTICE}", "g"), (2, f"again\n{NOTICE}", "h"), (6, "one\ntwo", "i")]
    # The columns "text", "place" and "dropped" of the input clash with names used inside.
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, note string, place int, dropped int")
    got = _kept(docs, min_documents=4)
    assert got == {
        (1, "a"): ("one\n", 3, 1), (2, "b"): ("two", 3, 2), (3, "c"): (f"{NOTICE}\n\nthree\n{NOTICE}", 4, 0), (4, "d"): ("", 1, 0), (5, "e"): ("", 1, 0),
        (None, "f"): ("", 1, 1), (None, "g"): ("no key", 2, 1), (2, "h"): ("again", 2, 1), (6, "i"): ("one\ntwo", 2, 0)}
    # Rows of one key are one document, so four documents hold the notice, not six.
    assert all(not dropped for _, _, dropped in _kept(docs, min_documents=5).values())
    assert _kept(docs.limit(0)) == {}


def test_one_text_of_very_many_lines(spark):
    long = "\n".join(f"{NOTICE} {i % 3000}" for i in range(60_000))
    docs = spark.createDataFrame([(i, f"{NOTICE} {i}\nown", "") for i in range(9)] + [(-i, long, "") for i in range(1, 6)], "doc_id long, text string, note string")
    got = _kept(docs)
    # The nine later documents hold lines 0 to 8, and document -1 the last copy of the others.
    assert got[-1, ""][1:] == (60_000, 9 * 20) and got[-2, ""] == ("", 60_000, 60_000) and got[4, ""][2] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, scale):
    base = data_dir(scale)
    view = {"documents": f"SELECT * FROM read_parquet('{base}/documents.parquet')"}
    assert_same(jobs.texts_without_shared_lines(spark, base), jobs.TEXTS_WITHOUT_SHARED_LINES_SQL, base, view)
