import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import FEB, JAN
from test_rules import addresses, customers


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory):
    """A registry of three deliveries. All people, addresses and numbers in it are made up."""
    path = str(tmp_path_factory.mktemp("registry"))
    customers(
        spark,
        {"linha": 0, "data_evento": "2024-01-01 10:00:00"},
        {"linha": 1, "id_cliente": "2"},
        {"batch_id": 2, "linha": 0, "status": "inativo", "data_evento": "2024-02-01 10:00:00"},
        {"batch_id": 2, "linha": 1, "id_cliente": "3"},
        # A late record of customer 1, and two rows that are rejected.
        {"batch_id": 3, "linha": 0, "id_cliente": "01", "email": "antes@correio.test", "data_evento": "2023-12-01 10:00:00"},
        {"batch_id": 3, "linha": 1, "id_cliente": "4", "cpf": "907 315 248 66", "data_nascimento": "3/2/1980", "status": "Ativo "},
        {"batch_id": 3, "linha": 2, "id_cliente": "5", "nome": None},
    ).write.parquet(f"{path}/customer_sheet.parquet")
    addresses(
        spark,
        {"linha": 0},
        {"batch_id": 2, "linha": 0, "id_endereco": "11", "id_cliente": "2"},
        {"batch_id": 2, "linha": 1, "id_endereco": "12", "id_cliente": "3", "estado": "SPP", "cep": " 70311-045 "},
    ).write.parquet(f"{path}/address_sheet.parquet")
    spark.createDataFrame(
        [(1, JAN, "a.xlsx", None), (2, FEB, "b.xlsx", dt.datetime(2024, 2, 9)), (3, FEB, "c.xlsx", None)],
        "batch_id long, data_processamento date, source_file string, received_at timestamp",
    ).write.parquet(f"{path}/load_batches.parquet")
    return path
