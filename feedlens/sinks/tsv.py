"""TSV exports that round-trip losslessly through :func:`feedlens.sources.tsv.read_tsv`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedlens.functions.tsv import format_field
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tsv import DIALECT

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_tsv(
    folder: OutputFolder, name: str, df: DataFrame, gzipped: bool = False
) -> str:
    """Overwrite an export with UTF-8 TSV files, each with a header, and return the folder path."""
    path = folder.claim(name)
    fields = [format_field(col(f.name), f.dataType).alias(f.name) for f in df.schema]
    options = {**DIALECT, "lineSep": "\n", "emptyValue": "", "extension": "tsv"}
    options |= _GZIP_OPTIONS if gzipped else {}
    df.select(*fields).write.mode("overwrite").options(**options).csv(path)
    return path
