"""Column functions over landing paths and file names.

Landing file names carry routing information: hospital names such as
``SIH_SP_2009_07_001234.csv`` give the table (characters 1-3), the state
(5-6) and the year (8-11); outpatient names such as ``PAAC0801.csv`` or
``ABORO0901.json`` give a 2- or 3-letter table and the state, decided by the
length of the stem (the name before its last dot).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions the loader reads; compared case-sensitively.
SUPPORTED_EXTENSIONS = ("csv", "json", "parquet")

# A decodable hospital name: letters, '_', letters, '_', four digits, then anything.
HOSPITAL_NAME_PATTERN = r"^[A-Za-z]{3}_[A-Za-z]{2}_[0-9]{4}"

HOSPITAL_FEED = "SIHSUS"
OUTPATIENT_FEED = "SIASUS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: Column | str) -> Column:
    """The bare file name: the text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def extension(name: Column | str) -> Column:
    """Text after the last dot of a name; NULL when the name has no dot."""
    name = _col(name)
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def stem(name: Column | str) -> Column:
    """The name before its last dot (the whole name when it has no dot)."""
    return _stem(_col(name))


def _stem(name: Column) -> Column:
    ext = F.substring_index(name, ".", -1)
    return F.when(name.contains("."),
                  name.substr(F.lit(1), F.length(name) - F.length(ext) - 1)).otherwise(name)


def is_supported(name: Column | str) -> Column:
    """True when the last dot-part of the name is exactly csv, json or parquet."""
    return F.coalesce(extension(name).isin(*SUPPORTED_EXTENSIONS), F.lit(False))


def hospital_name_valid(name: Column | str) -> Column:
    return F.coalesce(_col(name).rlike(HOSPITAL_NAME_PATTERN), F.lit(False))


def hospital_table(name: Column | str) -> Column:
    return F.substring(_col(name), 1, 3)


def hospital_state(name: Column | str) -> Column:
    return F.substring(_col(name), 5, 2)


def hospital_year(name: Column | str) -> Column:
    return F.substring(_col(name), 8, 4)


def file_state(path: Column | str) -> Column:
    """State of a hospital row: characters 5-6 of its file's name."""
    return hospital_state(last_segment(path))


def outpatient_table(name: Column | str) -> Column:
    """2- or 3-letter table from an 8- or 9-character stem, else NULL."""
    s = _stem(_col(name))
    return (F.when(F.length(s) == 9, F.substring(s, 1, 3))
            .when(F.length(s) == 8, F.substring(s, 1, 2)))


def outpatient_state(name: Column | str) -> Column:
    s = _stem(_col(name))
    return (F.when(F.length(s) == 9, F.substring(s, 4, 2))
            .when(F.length(s) == 8, F.substring(s, 3, 2)))


def outpatient_name_valid(name: Column | str) -> Column:
    return F.length(_stem(_col(name))).isin(8, 9)


def partition_path(root: str, table: Column, uf: Column, year: Column | None = None) -> Column:
    """Bronze partition folder: ``<root>/<table>/UF=<uf>[/ANO_CMPT=<year>]``."""
    base = F.concat(F.lit(root.rstrip("/") + "/"), table, F.lit("/UF="), uf)
    if year is None:
        return base
    return F.concat(base, F.lit("/ANO_CMPT="), year)
