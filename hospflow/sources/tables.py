"""Reading the raw input tables of the lake by name.

Each raw table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOSPITAL_ADMISSIONS = "hospital_admissions"
OUTPATIENT_RECORDS = "outpatient_records"
LANDING_FILES = "landing_files"
ARRIVAL_EVENTS = "arrival_events"
READ_LOG = "read_log"
CHANGE_LOG = "change_log"
FILE_DELIVERIES = "file_deliveries"
REDELIVERED_ADMISSIONS = "redelivered_admissions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def hospital_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOSPITAL_ADMISSIONS)


def outpatient_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OUTPATIENT_RECORDS)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_FILES)


def arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARRIVAL_EVENTS)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READ_LOG)


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHANGE_LOG)


def file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILE_DELIVERIES)


def redelivered_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REDELIVERED_ADMISSIONS)


# Columns of the landed hospital rows (besides the file they came from).
HOSPITAL_COLUMNS = (
    "_c0", "UF_ZI", "ANO_CMPT", "MES_CMPT", "UF", "N_AIH", "CNES", "MUNIC_MOV", "MUNIC_RES", "UF_RES",
    "NASC", "SEXO", "RACA_COR", "CEP", "COD_IDADE", "IDADE", "DIAG_PRINC", "DT_INTER", "DT_SAIDA",
    "DIAS_PERM", "QT_DIARIAS", "UTI_MES_TO", "MORTE", "CID_MORTE", "VAL_SH", "VAL_SP", "VAL_TOT", "US_TOT",
)

# The declared outpatient layout: 59 text columns, in this order.
OUTPATIENT_COLUMNS = (
    "Prop_0",
    "AP_MVM", "AP_CONDIC", "AP_GESTAO", "AP_CODUNI", "AP_AUTORIZ", "AP_CMP", "AP_PRIPAL", "AP_VL_AP",
    "AP_UFMUN", "AP_TPUPS",
    "AP_TIPPRE", "AP_MN_IND", "AP_CNPJCPF", "AP_CNPJMNT", "AP_CNSPCN", "AP_COIDADE", "AP_NUIDADE",
    "AP_SEXO", "AP_RACACOR", "AP_MUNPCN",
    "AP_UFNACIO", "AP_CEPPCN", "AP_UFDIF", "AP_MNDIF", "AP_DTINIC", "AP_DTFIM", "AP_TPATEN", "AP_TPAPAC",
    "AP_MOTSAI", "AP_OBITO",
    "AP_ENCERR", "AP_PERMAN", "AP_ALTA", "AP_TRANSF", "AP_DTOCOR", "AP_CODEMI", "AP_CATEND", "AP_APACANT",
    "AP_UNISOL", "AP_DTSOLIC",
    "AP_DTAUT", "AP_CIDCAS", "AP_CIDPRI", "AP_CIDSEC", "AP_ETNIA",
    "AB_IMC", "AB_PROCAIH", "AB_DTCIRUR", "AB_NUMAIH", "AB_PRCAIH2", "AB_PRCAIH3", "AB_NUMAIH2",
    "AB_DTCIRG2", "AB_MESACOM", "AB_ANOACOM",
    "AB_PONTBAR", "AB_TABBARR",
    "AP_NATJUR",
)
