"""The registry's data flow as DataFrame transformations.

Every function here is lazy and storage-free; the jobs in
:mod:`strata.plans.jobs` add the layer writes around them. Because each
delivery's validation is keyed by ``batch_id``, any number of deliveries
can be validated in one pass and still be judged each on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import age_years
from strata.functions.parse import text_to_date, text_to_int, text_to_timestamp
from strata.operators.dedup import drop_copies, latest_per_key
from strata.operators.validation import Rule, annotate, flag_parent, flag_parent_within, is_valid, reasons, split
from strata.plans.rules import ADDRESS_RULES, CUSTOMER_RULES, OWNER_FOUND
from strata.sources.sheets import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, ROW_ID

# Fixed clock of a load: update time of stage rows and as-of date of ages.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Placeholders of the mart for missing values.
NO_STREET = "Sem endereço"
NO_DISTRICT = "Sem bairro"
NO_CITY = "Sem cidade"
NO_STATE = "Sem estado"
NO_ADDRESS_ID = -1

# The state code typo merged by the state report.
STATE_RECODE = {"SPP": "SP"}

STAGE_CUSTOMER_COLUMNS = [
    "id_cliente",
    "nome",
    "email",
    "cpf",
    "data_nascimento",
    "status",
    "data_evento",
    "batch_id",
    "linha",
    "data_processamento",
    "data_atualizacao",
]

STAGE_ADDRESS_COLUMNS = [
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
    "batch_id",
    "linha",
    "data_processamento",
    "data_atualizacao",
]

MART_COLUMNS = [
    "id_cliente",
    "id_endereco",
    "nome",
    "email",
    "cpf",
    "status",
    "data_nascimento",
    "logradouro",
    "bairro",
    "cidade",
    "data_atualizacao",
    "idade",
    "estado",
]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- validation


def validate_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with their error array (see :mod:`strata.plans.rules`)."""
    return annotate(customers, CUSTOMER_RULES)


def accepted_keys(validated_customers: DataFrame) -> DataFrame:
    """``(batch_id, id_cliente)`` of accepted customers, as typed."""
    return validated_customers.where(is_valid()).select("batch_id", "id_cliente")


def owner_flag(addresses: DataFrame, validated_customers: DataFrame, flag: str = OWNER_FOUND) -> DataFrame:
    """Flag addresses whose owner text is an accepted customer of the same delivery."""
    return flag_parent(addresses, accepted_keys(validated_customers), ["batch_id", "id_cliente"], flag)


def validate_addresses(addresses: DataFrame, validated_customers: DataFrame) -> DataFrame:
    """Address rows with their error array; the owner must be accepted in the same delivery."""
    flagged = owner_flag(addresses, validated_customers)
    return annotate(flagged, ADDRESS_RULES).drop(OWNER_FOUND)


def validate_delivered_addresses(addresses: DataFrame, validated_customers: DataFrame) -> DataFrame:
    """:func:`validate_addresses` of sheet rows that may hold copies, which are dropped.

    Finding owners and dropping copies both work within a delivery, so the
    rows are shuffled once, and those of a delivery share a task.
    """
    rows = addresses.select(*ROW_ID, *ADDRESS_COLUMNS)
    flagged = flag_parent_within(rows, accepted_keys(validated_customers), ["batch_id", "id_cliente"], OWNER_FOUND, "batch_id")
    return annotate(drop_copies(flagged, ROW_ID), ADDRESS_RULES).drop(OWNER_FOUND)


def accepted_addresses(addresses: DataFrame, validated_customers: DataFrame) -> DataFrame:
    """The address rows that :func:`validate_addresses` accepts, with stage types and without their errors.

    The rules on single cells and the conversions come first, so that rejected
    rows, columns that nothing else reads and long texts of numbers and times
    aren't moved to the owners. These are matched as typed.
    """
    own = [Rule(r.field, r.blank_message) if r.field == "id_cliente" else r for r in ADDRESS_RULES]
    accepted, _ = split(annotate(addresses, own))
    typed = cast_addresses(accepted.withColumn("_owner", F.col("id_cliente"))).drop("id_cliente").dropna(subset=["id_endereco"])
    owners = accepted_keys(validated_customers).distinct().withColumnRenamed("id_cliente", "_owner")
    found = typed.join(owners, ["batch_id", "_owner"], "left_semi")
    return found.withColumn("id_cliente", text_to_int("_owner")).drop("_owner")


def validation_result(validated: DataFrame, entity: str) -> DataFrame:
    """``entity, batch_id, linha, accepted, motivo_rejeicao`` of annotated rows."""
    return validated.select(
        F.lit(entity).alias("entity"),
        "batch_id",
        "linha",
        is_valid().alias("accepted"),
        reasons().alias("motivo_rejeicao"),
    )


def stamp_load_date(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Add each row's delivery load date as ``data_processamento``.

    ``load_batches`` grows with the number of deliveries, so the join is
    left to the planner: adaptive execution broadcasts it while it is small.
    """
    return rows.join(batches.select("batch_id", "data_processamento"), "batch_id", "left")


def raw_customers(validated_customers: DataFrame, batches: DataFrame) -> DataFrame:
    accepted, _ = split(validated_customers)
    return stamp_load_date(accepted, batches).select(*ROW_ID, *CUSTOMER_COLUMNS, "data_processamento")


def raw_addresses(validated_addresses: DataFrame, batches: DataFrame) -> DataFrame:
    accepted, _ = split(validated_addresses)
    return stamp_load_date(accepted, batches).select(*ROW_ID, *ADDRESS_COLUMNS, "data_processamento")


# ------------------------------------------------------------------- typing

def record_order() -> list[Column]:
    """Ranking of records of one key, newest first.

    Greatest record time (NULL last), then later load date, larger
    delivery id and larger row number; ``(batch_id, linha)`` is unique, so
    the order is total and the winner repeatable.
    """
    return [
        F.col("data_evento").desc_nulls_last(),
        F.col("data_processamento").desc_nulls_last(),
        F.col("batch_id").desc(),
        F.col("linha").desc(),
    ]


def cast_customers(rows: DataFrame) -> DataFrame:
    """Stage types for customer rows; bad text becomes NULL, never an error."""
    return rows.withColumns(
        {
            "id_cliente": text_to_int("id_cliente"),
            "data_nascimento": text_to_date("data_nascimento"),
            "data_evento": text_to_timestamp("data_evento"),
        }
    )


def cast_addresses(rows: DataFrame) -> DataFrame:
    """Stage types for address rows; bad text becomes NULL, never an error."""
    return rows.withColumns(
        {
            "id_endereco": text_to_int("id_endereco"),
            "id_cliente": text_to_int("id_cliente"),
            "data_evento": text_to_timestamp("data_evento"),
        }
    )


def stage_customers(raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current customers: typed, NULL ids dropped, latest record per id."""
    typed = cast_customers(raw).dropna(subset=["id_cliente"])
    latest = latest_per_key(typed, ["id_cliente"], record_order())
    return latest.withColumn("data_atualizacao", _ts(run_ts)).select(*STAGE_CUSTOMER_COLUMNS)


def stage_addresses(raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Current addresses: typed, rows without both ids dropped, latest per address id."""
    return current_addresses(cast_addresses(raw), run_ts)


def current_addresses(typed: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """:func:`stage_addresses` of rows that have stage types already."""
    latest = latest_per_key(typed.dropna(subset=["id_endereco", "id_cliente"]), ["id_endereco"], record_order())
    return latest.withColumn("data_atualizacao", _ts(run_ts)).select(*STAGE_ADDRESS_COLUMNS)


# --------------------------------------------------------------------- mart


def active_customers(stage_c: DataFrame) -> DataFrame:
    """Customers whose latest record has status exactly ``ativo``."""
    return stage_c.where(F.col("status") == F.lit("ativo"))


def customer_address_pairs(active: DataFrame, stage_a: DataFrame) -> DataFrame:
    """Left outer pairing of active customers with their current addresses.

    Written as an inner join plus the customers that own no address. A
    customer may own a large share of all addresses; in the inner join
    adaptive execution can split that hot key on either side, and the
    anti join only needs the distinct owner ids, so the hot key is
    reduced to one row before it is shuffled. No customer of a stage table
    lacks an id; saying so lets both joins share one shuffle of the customers.
    """
    addr = stage_a.drop("batch_id", "linha", "data_processamento")
    c = active.drop("data_evento", "batch_id", "linha", "data_processamento", "data_atualizacao").where("id_cliente is not null")
    paired = c.join(addr, "id_cliente", "inner")
    owners = stage_a.select("id_cliente").distinct()
    lonely = c.join(owners, "id_cliente", "left_anti")
    return paired.unionByName(lonely, allowMissingColumns=True)


def mart_projection(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "id_cliente",
        "id_endereco",
        "nome",
        "email",
        "cpf",
        "status",
        "data_nascimento",
        "logradouro",
        "bairro",
        "cidade",
        "estado",
        "data_atualizacao",
    )


def default_key(c: Column | str = "id_endereco") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(NO_ADDRESS_ID))


def default_blank_text(c: Column | str = "logradouro", text: str = NO_STREET) -> Column:
    """Placeholder for NULL, space-only or ``nan`` (any case, untrimmed) text."""
    c = F.col(c) if isinstance(c, str) else c
    missing = c.isNull() | (F.trim(c) == F.lit("")) | (F.lower(c) == F.lit("nan"))
    return F.when(missing, F.lit(text)).otherwise(c)


NULL_DEFAULTS = {"bairro": NO_DISTRICT, "cidade": NO_CITY, "estado": NO_STATE}


def build_mart(
    stage_c: DataFrame,
    stage_a: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The analytics mart: active customers by address, with defaults and age."""
    projected = mart_projection(customer_address_pairs(active_customers(stage_c), stage_a))
    return projected.select(
        "id_cliente",
        default_key("id_endereco").alias("id_endereco"),
        "nome",
        "email",
        "cpf",
        "status",
        "data_nascimento",
        default_blank_text("logradouro").alias("logradouro"),
        F.coalesce("bairro", F.lit(NO_DISTRICT)).alias("bairro"),
        F.coalesce("cidade", F.lit(NO_CITY)).alias("cidade"),
        F.coalesce("data_atualizacao", _ts(run_ts)).alias("data_atualizacao"),
        age_years("data_nascimento", as_of).alias("idade"),
        F.coalesce("estado", F.lit(NO_STATE)).alias("estado"),
    )


# ------------------------------------------------------------------ reports


def recode(c: Column | str = "estado", mapping: dict[str, str] = STATE_RECODE) -> Column:
    """Replace exact values by ``mapping``; everything else, NULL included, stays."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def state_report(mart: DataFrame) -> DataFrame:
    """Mart rows and mean age per reported state, largest first.

    Counts mart rows, so a customer with two addresses counts twice.
    """
    return (
        mart.groupBy(recode("estado").alias("estado"))
        .agg(
            F.count(F.lit(1)).alias("total_clientes"),
            F.round(F.avg("idade"), 1).alias("idade_media"),
        )
        .orderBy(F.col("total_clientes").desc(), F.col("estado").asc_nulls_first())
    )


# ------------------------------------------------------------ one-pass flow


class Flow:
    """The whole registry over a set of deliveries, computed in one pass.

    Gives the same tables that loading the deliveries one by one leaves
    behind (raw, stage, mart) without writing anything; the layer jobs are
    built from the same functions.
    """

    def __init__(self, sheets, run_ts: dt.datetime = DEFAULT_RUN_TS, as_of: dt.date = DEFAULT_AS_OF):
        self.sheets = sheets
        self.run_ts = run_ts
        self.as_of = as_of

    def customers(self) -> DataFrame:
        return self.sheets.distinct_customers()

    def addresses(self) -> DataFrame:
        return self.sheets.distinct_addresses()

    def validated_customers(self) -> DataFrame:
        return validate_customers(self.customers())

    def validated_addresses(self) -> DataFrame:
        return validate_delivered_addresses(self.sheets.addresses, self.validated_customers())

    def raw_customers(self) -> DataFrame:
        return raw_customers(self.validated_customers(), self.sheets.batches)

    def raw_addresses(self) -> DataFrame:
        return raw_addresses(self.validated_addresses(), self.sheets.batches)

    def stage_customers(self) -> DataFrame:
        return stage_customers(self.raw_customers(), self.run_ts)

    def stage_addresses(self) -> DataFrame:
        return stage_addresses(self.raw_addresses(), self.run_ts)

    def mart(self) -> DataFrame:
        return build_mart(self.stage_customers(), self.stage_addresses(), self.run_ts, self.as_of)

    def stored_mart(self) -> DataFrame:
        """The mart as it reads back from storage: an empty state becomes NULL."""
        m = self.mart()
        return m.withColumn("estado", F.when(F.col("estado") != F.lit(""), F.col("estado")))
