from collections import defaultdict

from cohortcast.llm.line_dedup import drop_boilerplate

from .odd_rows import ROWS, no_documents, odd_documents


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = []
    for k in range(100):
        lines = [f"Page {k} tells its own story at length.", "All rights reserved." if k % 2 else "Other", f"Shared by few {k // 3}"]
        rows.append((k, "\n".join(lines), "big"))
        rows.append((1000 + k, "All rights reserved." if k < 4 else f"unique {k}", "small"))
    rows += [(2000 + k, "A page that was crawled again and again.\nIts second line.", "big") for k in range(80)]
    held, bodies = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        bodies[host].add(text)
        for line in text.split("\n"):
            held[host, line].add(text)
    out = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    for doc_id, text, host in rows:
        kept = [x for x in text.split("\n") if not (len(held[host, x]) >= 5 and len(held[host, x]) > 0.05 * len(bodies[host]))]
        assert out[doc_id].text == "\n".join(kept) and out[doc_id].n_dropped_lines == text.count("\n") + 1 - len(kept)
    assert out[2000].n_dropped_lines == 0 and out[1].n_dropped_lines == 1


def test_boilerplate_may_be_the_longest_line(spark):
    licence = "This page may be copied and changed under the terms of the licence. " * 5
    rows = [(k, f"Story {k}.\n{licence}\nHome", "host") for k in range(50)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert {r.doc_id: r.text for r in out} == {k: f"Story {k}." for k in range(50)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    out = drop_boilerplate(docs)
    assert set(out.columns) == {*docs.columns, "n_dropped_lines"} and out.count() == len(ROWS)
    assert sorted(str(r.text) for r in out.collect()) == sorted(str(r[1]) for r in ROWS)
    assert drop_boilerplate(no_documents(spark)).count() == 0
