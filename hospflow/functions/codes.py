"""Derived codes of an admission: case and patient keys, cancer type, age band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10 chapter of malignant neoplasms, compared by code point on the first
# three characters (lower-case codes fall outside).
CANCER_FIRST = "C00"
CANCER_LAST = "C97"

# Age unit codes: 2 days, 3 months, 4 years, 5 years above one hundred.
AGE_UNIT_DAYS = "2"
AGE_UNIT_MONTHS = "3"
AGE_UNIT_YEARS = "4"
AGE_UNIT_CENTURY = "5"

AGE_BAND_WIDTH = 10
AGE_BAND_TOP = 80
UNKNOWN_BAND = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_id(diagnosis="DIAG_PRINC", birth="NASC", sex="SEXO", cep="CEP") -> Column:
    """Diagnosis, birth date (yyyy-MM-dd), sex and postal code, no separator.

    NULL when any part is NULL: ``concat`` propagates NULL, unlike ``concat_ws``.
    """
    return F.concat(_col(diagnosis), F.date_format(_col(birth), "yyyy-MM-dd"), _col(sex), _col(cep))


def patient_id(birth="NASC", sex="SEXO", cep="CEP") -> Column:
    """Approximate person key: birth date, sex and postal code joined by '|'."""
    b, s, c = _col(birth), _col(sex), _col(cep)
    return F.when(b.isNotNull() & s.isNotNull() & c.isNotNull(),
                  F.concat_ws("|", F.date_format(b, "yyyy-MM-dd"), s, c))


def cancer_type(diagnosis="DIAG_PRINC") -> Column:
    """First three characters of the diagnosis."""
    return F.substring(_col(diagnosis), 1, 3)


def is_cancer(diagnosis="DIAG_PRINC") -> Column:
    t = cancer_type(diagnosis)
    return (t >= F.lit(CANCER_FIRST)) & (t <= F.lit(CANCER_LAST))


def age_years(age="IDADE", unit="COD_IDADE") -> Column:
    """Age in whole years from the age and its unit code."""
    a, u = _col(age), _col(unit)
    return (F.when(a.isNull(), F.lit(None).cast("int"))
            .when(u == AGE_UNIT_YEARS, a)
            .when(u == AGE_UNIT_CENTURY, F.try_add(a, F.lit(100)))
            .when(u.isin(AGE_UNIT_DAYS, AGE_UNIT_MONTHS), F.lit(0))
            .cast("int"))


def age_band(years: Column | str) -> Column:
    """Ten-year band ('0-9' ... '70-79'), '80+', or 'unknown' for NULL/negative."""
    y = _col(years)
    low = (F.floor(y / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("int")
    return (F.when(y.isNull() | (y < 0), F.lit(UNKNOWN_BAND))
            .when(y >= AGE_BAND_TOP, F.lit(f"{AGE_BAND_TOP}+"))
            .otherwise(F.concat(low.cast("string"), F.lit("-"),
                                (low + AGE_BAND_WIDTH - 1).cast("string"))))
