"""Raw dumps of search hits, as indented JSON arrays or JSON Lines → hit rows.

A dump is one or more UTF-8 files.  In an indented array, only the end of a hit
stands on a line of its own at the array's indentation: deeper objects are
indented further, and texts can't hold a raw line break.  So the end of a hit
serves as the record separator of Spark's text source, which splits large files
into byte ranges; many tasks share one file, and none holds more than a hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.functions.text import in_year
from regnest.schemas import FILING_SOURCE, company_schema
from regnest.sources.pages import ENVELOPE, whole_json

HIT = "_index string, _type string, _id string, _score double"
#: Columns that give the place of a hit in its dump.
PLACE = ("_file", "_block", "_row")


def hit_texts(spark: SparkSession, path: str, indent: int | None = 4) -> DataFrame:
    """``line``, the JSON text of each hit of a dump, with its place in the dump (``PLACE``).

    ``indent`` is the number of blanks before each hit of an indented array; None
    reads JSON Lines.  Empty arrays, empty files and blank lines give no rows.
    Without any blanks, hits can't be told from the objects in them, so 0 is refused.
    """
    if indent is not None and indent < 1:
        raise ValueError("hits of an indented array stand behind at least one blank")
    if indent is None:
        texts, hit = spark.read.text(path), F.col("value")
    else:
        end = "\n" + " " * indent + "}"
        texts = spark.read.option("lineSep", end + ",").text(path)
        # What comes before the separator lacks its bracket; the last hit of a file still has it, and the array's end.
        start = F.regexp_replace(F.substring_index("value", end, 1), r"\A\x{FEFF}?\s*(\[\s*)?", "")
        hit = F.when(~start.rlike(r"\A\]?\s*\z"), F.concat(start, F.lit("}")))
    return texts.select(
        hit.alias("line"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ).filter(F.col("line").rlike(r"\S"))


def _parsed(texts: DataFrame, source: str) -> DataFrame:
    """The hits of ``texts``; one that is not JSON ends the job, as it would be lost otherwise."""
    hit = whole_json(F.col("line"), f"struct<{HIT}, _source:{source}>")
    broken = F.raise_error(F.concat(F.lit("not a search hit (is the indentation right?): "), F.substring("line", 1, 200)))
    return texts.select(*PLACE, F.coalesce(hit, broken).alias("hit")).select(*PLACE, "hit.*")


def dumped_company_hits(spark: SparkSession, path: str, indent: int | None = 4, year: int | None = None,
                        fields: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Company hits of a dump, like those of saved pages: the envelope and the parsed ``company`` (pruned to ``fields``).

    ``year`` keeps companies last updated in that year.
    """
    hits = _parsed(hit_texts(spark, path, indent), f"struct<Vrvirksomhed:{company_schema(fields)}>").select(
        *ENVELOPE, F.col("_source.Vrvirksomhed").alias("company"))
    return hits if year is None else hits.filter(in_year(F.col("company.sidstOpdateret"), year))


def dumped_filing_hits(spark: SparkSession, path: str, indent: int | None = 4) -> DataFrame:
    """Filing hits of a dump, like landed ones, with their place in the dump."""
    return _parsed(hit_texts(spark, path, indent), FILING_SOURCE)
