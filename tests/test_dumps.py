import json
import os

import pytest

from regnest.plans import extracts
from regnest.plans.dumps import tables_from_dumps
from regnest.plans.filings import filing_hits
from regnest.session import extract_root
from regnest.sources.dumps import hit_texts


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        out.write(text)


def _texts(spark, folder, indent=4):
    return [json.loads(r.line) for r in hit_texts(spark, folder, indent).orderBy("_file", "_block", "_row").collect()]


# Made-up hits with brackets, separators and line breaks inside texts, nested objects, and empty values.
HITS = [{"_id": str(i), "_source": {"text": "},\n    }\n]" * (i % 3), "list": [{"a": {}}, {"b": [None, i]}], "æ": []}}
        for i in range(40)]


@pytest.mark.parametrize("indent", [1, 2, 4])
def test_arrays_are_read_from_any_byte_range(spark, scratch, indent):
    _write(scratch, "a.json", json.dumps(HITS[:30], indent=indent, ensure_ascii=False))
    _write(scratch, "b.json", "[]")
    _write(scratch, "c.json", "\ufeff" + json.dumps(HITS[30:31], indent=indent).replace("\n", "\r\n") + "\r\n")
    _write(scratch, "d.json", "")
    _write(scratch, "e.json", json.dumps(HITS[31:], indent=indent))
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (whole, "1000", "97"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert _texts(spark, scratch, indent) == HITS
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)


def test_arrays_without_indentation_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="blank"):
        hit_texts(spark, scratch, 0)


def test_json_lines(spark, scratch):
    _write(scratch, "a.json", "\n".join(map(json.dumps, HITS)) + "\n\n")
    assert _texts(spark, scratch, None) == HITS


def test_tables_from_dumps_equal_the_direct_ones(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    want = {r.table_name: r[1:] for r in extracts.company_panel_extract(spark, base, 2020).collect()}
    filings = extracts.filings_extract(spark, base, 2020)
    want["financial_statements"] = (filings.count(), len(filings.columns))
    companies = [json.loads(r.line) for r in extracts.company_raw_export(spark, base).collect()]
    filed = [json.loads(line) for line in filing_hits(spark, base).drop("landed_at").toJSON().collect()]
    for form, indent in (("arrays", 4), ("lines", None)):
        for name, hits in (("companies", companies), ("filings", filed)):
            for part, some in enumerate((hits[:7], hits[7:], [])):
                _write(f"{scratch}/{form}/{name}", f"{part}.json",
                       json.dumps(some, indent=indent) if indent else "\n".join(map(json.dumps, some)))
        out = f"{scratch}/{form}/tables"
        written = tables_from_dumps(spark, f"{scratch}/{form}/companies", f"{scratch}/{form}/filings", out, 2020, indent)
        assert {r.table_name: r[1:] for r in written.collect()} == want
        assert spark.read.parquet(f"{out}/financial_statements").collect() == filings.collect()
        for name in ("main", "navne", "deltagerRelation"):
            direct = spark.read.parquet(f"{extract_root(spark, base)}/virksomhed_2020/{name}")
            rebuilt = spark.read.parquet(f"{out}/{name}")
            assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, direct.collect()))


def test_another_indentation_is_an_error(spark, scratch):
    _write(f"{scratch}/dump", "a.json", json.dumps(HITS, indent=2))
    with pytest.raises(Exception, match="indentation"):
        tables_from_dumps(spark, f"{scratch}/dump", f"{scratch}/dump", f"{scratch}/tables")
