"""The delivered sheet tables.

A delivery (batch) is one workbook with a customer sheet and an address
sheet, landed as text. Rows are identified by ``(batch_id, linha)``; a row
landed twice is an exact copy and counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import drop_copies

ROW_ID = ["batch_id", "linha"]

CUSTOMER_COLUMNS = [
    "id_cliente",
    "nome",
    "email",
    "cpf",
    "data_nascimento",
    "status",
    "data_evento",
]

ADDRESS_COLUMNS = [
    "id_endereco",
    "id_cliente",
    "cep",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "estado",
    "data_evento",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, columns: list[str], keep_extra: bool = True) -> DataFrame:
    """Give ``df`` the all-text input schema ``columns``.

    Missing columns become NULL strings, present ones are cast to string;
    columns outside the schema are kept after them when ``keep_extra``.
    """
    present = set(df.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in columns
    ]
    extra = [c for c in df.columns if c not in set(columns)] if keep_extra else []
    return df.select(*cols, *extra)


@dataclass
class Sheets:
    """The inputs of a load: customer and address rows and the delivery list."""

    customers: DataFrame
    addresses: DataFrame
    batches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sheets":
        return cls(
            customers=read_table(spark, data_dir, "customer_sheet"),
            addresses=read_table(spark, data_dir, "address_sheet"),
            batches=read_table(spark, data_dir, "load_batches"),
        )

    def distinct_customers(self) -> DataFrame:
        """Customer rows without copies. Those of a delivery, one workbook, share a task, so it is landed as one file."""
        return drop_copies(self.customers.select(*ROW_ID, *CUSTOMER_COLUMNS).repartition("batch_id"), ROW_ID)

    def distinct_addresses(self) -> DataFrame:
        return drop_copies(self.addresses.select(*ROW_ID, *ADDRESS_COLUMNS), ROW_ID)

    def only(self, batch_ids) -> "Sheets":
        """The same inputs restricted to some deliveries (pushed to the scan)."""
        ids = list(batch_ids)
        cond = F.col("batch_id").isin(ids)
        return Sheets(
            self.customers.where(cond), self.addresses.where(cond), self.batches.where(cond)
        )

    def restricted_to(self, batches: DataFrame) -> "Sheets":
        """The same inputs restricted to the deliveries listed in ``batches``."""
        ids = batches.select("batch_id")
        return Sheets(
            self.customers.join(ids, "batch_id", "left_semi"),
            self.addresses.join(ids, "batch_id", "left_semi"),
            batches,
        )

    def without_places(self, *columns: str) -> "Sheets":
        """The same inputs with NULL in some address columns, for jobs that don't read them; so these aren't moved or stored."""
        emptied = {c: F.lit(None).cast("string") for c in columns}
        return Sheets(self.customers, self.addresses.withColumns(emptied), self.batches)

    def load_dates(self) -> DataFrame:
        return self.batches.select("batch_id", "data_processamento")
