"""Landed JSON envelopes and CSV exports read back into the feed tables."""

import json
import os
import tempfile

from cohortcast.sources.feeds import ingest_bi_export, ingest_cohort_roi
from cohortcast.sources.landed import malformed_documents, read_landed_csv, read_landed_json
from cohortcast.sources.schemas import BI_EXPORT, COHORT_ROI, ROAS_ERROR_GRID
from cohortcast.sources.tables import read_table


def test_landed_json_round_trip(spark, sf001):
    roi = read_table(spark, sf001, "cohort_roi")
    rows = [r.asDict() for r in roi.limit(40).collect()]
    folder = tempfile.mkdtemp(prefix="landed-")
    for i in range(0, 40, 10):   # four landed responses of ten records
        with open(os.path.join(folder, f"resp-{i}.json"), "w") as fh:
            json.dump({"data": rows[i:i + 10]}, fh, allow_nan=True)
    with open(os.path.join(folder, "resp-broken.json"), "w") as fh:
        fh.write('{"data": [{"date_str": ')   # a truncated response, made up for the test
    back = read_landed_json(spark, folder, COHORT_ROI)
    assert back.count() == 40
    assert malformed_documents(spark, folder) == 1
    a = ingest_cohort_roi(back)[0].orderBy("cohort_date", "media_source").collect()
    b = ingest_cohort_roi(spark.createDataFrame(rows, COHORT_ROI))[0].orderBy("cohort_date", "media_source").collect()
    assert a == b


def test_landed_csv_round_trip(spark, sf001):
    # CSV does not tell an empty cell from a null one; the export parser treats both as no value,
    # so the export is compared after parsing and the numeric grid as stored
    for name, schema, parse in (("bi_export", BI_EXPORT, lambda df: ingest_bi_export(df)[0]),
                                ("roas_error_grid", ROAS_ERROR_GRID, lambda df: df)):
        t = read_table(spark, sf001, name)
        out = os.path.join(tempfile.mkdtemp(prefix="csv-"), name)
        t.write.option("header", True).csv(out)
        back = read_landed_csv(spark, out, schema)
        assert back.count() == t.count()
        assert parse(back).exceptAll(parse(t)).count() == 0


def test_landed_csv_is_read_by_column_name(spark, tmp_path):
    # An export whose columns have moved since the last one; made up for the test.
    (tmp_path / "export.csv").write_text("cohort_size,extra,response_availability\n500,x,7\n1000,,nothing\n")
    rows = read_landed_csv(spark, str(tmp_path / "export.csv"), ROAS_ERROR_GRID).collect()
    assert [tuple(r) for r in rows] == [(7, 500, None), (None, 1000, None)]
