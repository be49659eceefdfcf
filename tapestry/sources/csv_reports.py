"""Report CSV files read into the shape of the landed row tables.

The columns of the exchange's files drift: names are reordered, added, repeated or left
out from one day to the next, so every file is bound by its own first line.  A file of
any size is read in splits by many tasks.  A quoted cell may hold line breaks, so a
split can begin inside a cell: each split counts its lines with an odd number of quotation
marks, the counts of the splits before it say whether it begins inside one, and records get
their place in the file in the same way.  Lines of the same record are joined wherever they
were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapestry.functions import clean
from tapestry.operators.quality import KNOWN_HEADERS, header_names
from tapestry.sources import store
from tapestry.sources.landing import MARKET_CELLS, SCHEMAS, SETTLEMENT_CELLS, TAPE_CELLS

CELLS = {clean.MARKET: MARKET_CELLS, clean.SETTLEMENT: SETTLEMENT_CELLS, clean.TAPE: TAPE_CELLS}
COLUMNS = list(dict.fromkeys(MARKET_CELLS + SETTLEMENT_CELLS + TAPE_CELLS))
ROW_TABLES = {clean.MARKET: "market_rows", clean.SETTLEMENT: "settlement_rows", clean.TAPE: "tape_rows"}
CSV_FILES = "*.[cC][sS][vV]"

#: One cell with its quotation marks, up to the next comma or the record's end.
CELL = r'("(?:[^"]++|"")*+"|[^,]*+)(?:,|\z)'


def _file_name(path: Column) -> Column:
    """The plain name of a file whose path is percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, number (from 0, the header) and text of every record of the CSV files.

    A record is a line, or several where a quoted cell holds line breaks.  Empty lines
    are records too.  After a mark that is never closed, the rest of the file is one cell.
    """
    lines = spark.read.option("pathGlobFilter", CSV_FILES).option("lineSep", "\n").text(folder)
    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.select(
        F.col("_metadata.file_name").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (marks % 2).alias("odd"),
    )
    lines = store._stage(lines, [])

    place = ["path", "split"]
    splits = lines.groupBy(*place).agg(F.min("line").alias("first"), F.count("*").alias("lines"), F.sum("odd").alias("odds"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = store._stage(splits.withColumn("within", F.coalesce(F.sum("odds").over(before), F.lit(0)) % 2), [])

    # Only splits with a cell over several lines need their lines in order; elsewhere each line is a record.
    in_split = Window.partitionBy(*place).orderBy("line")
    earlier_odd = F.coalesce(F.sum("odd").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    torn = lines.join(splits.filter("odds > 0 or within = 1").select(*place, "within"), place)
    torn = torn.withColumn("inside", (F.col("within") + earlier_odd) % 2)
    torn = store._stage(torn.withColumn("begun", F.sum(F.lit(1) - F.col("inside")).over(in_split)), [])

    splits = splits.join(torn.groupBy(*place).agg(F.max("begun").alias("begun")), place, "left")
    splits = splits.withColumn("earlier", F.coalesce(F.sum(F.coalesce("begun", "lines")).over(before), F.lit(0)))
    names = _file_name(F.col("path")).alias("source_file")
    splits = store._stage(splits.select(*place, names, "first", "earlier", F.col("begun").isNull().alias("plain")), [])

    plain = lines.join(splits.filter("plain"), place).select("source_file", (F.col("earlier") + F.col("line") - F.col("first")).alias("number"), "text")
    torn = torn.join(splits, place).withColumn("number", F.col("earlier") + F.col("begun") - 1)
    whole = (F.col("inside") == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("split", "line", "text")))
    joined = torn.filter(~whole).groupBy("source_file", "number").agg(F.array_join(F.transform(parts, lambda x: x["text"]), "\n").alias("text"))
    out = plain.unionByName(torn.filter(whole).select("source_file", "number", "text")).unionByName(joined)
    # Lines may end in a carriage return and a line feed.
    return out.withColumn("text", F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text")))


def _cells(text: Column) -> Column:
    """The cells of a record, exactly as written but for their quotation marks."""
    plain = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    quoted = lambda x: F.startswith(x, F.lit('"')) & F.endswith(x, F.lit('"')) & (F.length(x) > 1)
    cells = F.transform(F.regexp_extract_all(text, F.lit(CELL), F.lit(1)), lambda x: F.when(quoted(x), plain(x)).otherwise(x))
    return F.when(F.contains(text, F.lit('"')), cells).otherwise(F.split(text, ",", -1))


def _places(names: Column, family: Column) -> Column:
    """For each landed column, where the header has it; the last of repeated names counts."""

    def place(column: str) -> Column:
        found = F.lit(None).cast("int")
        for of, cells in CELLS.items():
            if column in cells:
                name = F.lit(KNOWN_HEADERS[of][cells.index(column)])
                last = F.size(names) - F.array_position(F.reverse(names), name).cast("int")
                found = F.when((family == of) & F.array_contains(names, name), last).otherwise(found)
        return found.alias(column)

    return F.struct(*map(place, COLUMNS))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, source_row, family and all landed cells of the CSV files in `folder`.

    source_row is the record's place after the header, from 1, empty lines counted.
    Records without any text but white space are left out.  Cells keep their exact
    text; an empty cell, one that a short record lacks, a column that the header lacks
    and the columns of other families are null.
    """
    found = records(spark, folder)
    family = clean.report_family("source_file")
    headers = found.filter("number = 0").select("source_file", _places(header_names(F.col("text")), family).alias("at"))
    headers = store._stage(headers, [])
    # Any character but white space, commas and quotation marks fills a cell; other records are looked at cell by cell.
    filled = (F.ltrim("text", F.lit(f'{clean.WHITESPACE},"')) != "") | F.exists(_cells(F.col("text")), lambda x: ~clean.is_blank(x))
    rows = found.filter("number > 0").filter(filled)
    rows = rows.select("source_file", F.col("number").alias("source_row"), _cells(F.col("text")).alias("cells")).join(headers, "source_file")
    cell = lambda column: F.nullif(F.get("cells", F.col(f"at.{column}")), F.lit("")).alias(column)
    return rows.select("source_file", "source_row", family.alias("family"), *map(cell, COLUMNS))


def land_reports(spark: SparkSession, folder: str, landing_dir: str) -> None:
    """Write the listing and the row tables of a landing folder from a folder of CSV files.

    With the label dictionaries beside them, all jobs over landed rows can run.  Files
    without a byte are not listed.
    """
    rows = store._stage(read_reports(spark, folder), [])
    for family, table in ROW_TABLES.items():
        own = rows.filter(F.col("family") == family).select(*SCHEMAS[table].names)
        own.write.mode("overwrite").parquet(f"{landing_dir}/{table}.parquet")
    files = spark.read.format("binaryFile").option("pathGlobFilter", CSV_FILES).load(folder)
    name = _file_name(F.col("_metadata.file_name"))
    files = files.select(name.alias("file_name"), F.col("length").alias("byte_size"), F.col("modificationTime").alias("modified_at"))
    first = spark.read.option("pathGlobFilter", CSV_FILES).text(folder).filter("_metadata.file_block_start = 0")
    first = first.select(name.alias("file_name"), "value", F.monotonically_increasing_id().alias("line"))
    header = first.groupBy("file_name").agg(F.min_by("value", "line").alias("header"))
    files.join(header, "file_name", "left").write.mode("overwrite").parquet(f"{landing_dir}/report_files.parquet")
