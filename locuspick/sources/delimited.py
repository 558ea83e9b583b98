"""Readers for the delimited text files the inputs are usually delivered as.

Schemas are declared and columns go by position, whatever the header calls them.  A bare ``NA`` or an
empty cell is missing.  A quoted cell is text, so ``"NA"`` is a name and ``""`` an empty text; quotes
inside it are doubled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.sources.schemas import ONE_LINE_ROWS, PROTEIN_LINKS, TABLE_SCHEMAS
from locuspick.sources.tables import Inputs

MISSING = "NA"


def quoted_cell(text: F.Column, sep: str) -> F.Column:
    """A text as one cell: quoted if it would otherwise read as missing or as several cells."""
    ambiguous = text.isin("", MISSING) | text.rlike(f'["\r\n{re.escape(sep[0])}]')
    doubled = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(ambiguous, doubled).otherwise(text)


def split_cells(line: F.Column, sep: str) -> F.Column:
    """The cells of a line as an array of texts, missing ones as NULL; undoes :func:`quoted_cell`."""
    cell = rf'("[^"]*+(?:""[^"]*+)*+"|[^{re.escape(sep[0])}]*+){re.escape(sep)}'
    cells = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(cell), 1)
    inner = lambda c: F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda c: F.when(c.rlike(r'(?s)^".*"$'), inner(c)).when(~c.isin("", MISSING), c))


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   one_line_rows: bool = False) -> DataFrame:
    """Read a text table with a header exactly as it was written, line breaks within quotes included.

    The CSV reader does not tell ``NA`` from ``"NA"``.  It keeps the raw text of records that do not fit
    the schema, so it is given one column too many and the cells are taken from that text.

    A file can only be split between tasks if every line break ends a row.  State that with
    ``one_line_rows``; other files are read by one task each.
    """
    parsed = [f"cell_{i}" for i in range(len(schema) + 1)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in [*parsed, "record"]))
            .option("columnNameOfCorruptRecord", "record").option("multiLine", not one_line_rows)
            .option("header", True).option("sep", sep).option("escape", '"').csv(path))
    cells = rows.select(F.coalesce(split_cells(F.col("record"), sep), F.array(*parsed)).alias("cells"))
    return cells.select(*[F.get("cells", F.lit(i)).try_cast(field.dataType).alias(field.name)
                          for i, field in enumerate(schema)])


def scan_links_text(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """The 16-column link file.  Protein identifiers hold no line breaks, so large files are split."""
    return (spark.read.schema(PROTEIN_LINKS).option("header", True).option("sep", sep)
            .option("escape", '"').option("nullValue", MISSING).csv(path))


def scan_table_text(spark: SparkSession, path: str, name: str, sep: str = "\t") -> DataFrame:
    """Any input table from delimited text, with the declared schema of ``name``."""
    return scan_delimited(spark, path, TABLE_SCHEMAS[name], sep, name in ONE_LINE_ROWS)


class TextInputs(Inputs):
    """Lazy handles on the input tables of a folder of text files named ``<table>.txt``.

    Links are separated by spaces, all other tables by tabs.
    """

    def read(self, name: str) -> DataFrame:
        path = f"{self.base_dir.rstrip('/')}/{name}.txt"
        return scan_links_text(self.spark, path) if name == "protein_links" else \
            scan_table_text(self.spark, path, name)
